WITH totals AS (
    SELECT sales_rep_id, sum(amount)::DECIMAL(28,2) AS total_sales, count(amount) AS no_transactions
    FROM rep_transactions
    GROUP BY sales_rep_id
)
SELECT sales_rep_id, rep.name, region.name AS country, total_sales, no_transactions
FROM totals
JOIN sales_reps rep ON rep.id = sales_rep_id
JOIN sales_regions region ON region.id = rep.region_id
