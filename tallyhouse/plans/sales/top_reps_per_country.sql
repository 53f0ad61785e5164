WITH totals AS (
    SELECT sales_rep_id, sum(amount)::DECIMAL(28,2) AS total_sales, count(amount) AS no_transactions
    FROM rep_transactions
    GROUP BY sales_rep_id
), countries AS (
    SELECT DISTINCT rep.id AS sales_rep_id, region.name AS country
    FROM sales_reps rep JOIN sales_regions region ON region.id = rep.region_id
)
SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY total_sales DESC, sales_rep_id
       )::INT AS rank,
       sales_rep_id, total_sales, no_transactions
FROM totals JOIN countries USING (sales_rep_id)
WHERE no_transactions > 0
QUALIFY rank <= 10
