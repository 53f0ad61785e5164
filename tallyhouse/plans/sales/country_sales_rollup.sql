WITH matched AS (
    SELECT t.*, region.name AS country, date_trunc('month', transaction_date)::DATE AS sales_month
    FROM rep_transactions t
    JOIN sales_reps rep ON rep.id = t.sales_rep_id
    JOIN sales_regions region ON region.id = rep.region_id
)
SELECT CASE grouping(country, sales_month)
           WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' ELSE 'total'
       END AS grain,
       country, sales_month,
       count(id) AS num_transactions,
       sum(amount)::DECIMAL(28,2) AS total_amount,
       count(DISTINCT sales_rep_id) AS active_reps
FROM matched
GROUP BY ROLLUP (country, sales_month)
