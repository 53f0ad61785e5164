WITH matched AS (
    SELECT t.*, rep.region_id
    FROM rep_transactions t
    JOIN sales_reps rep ON rep.id = t.sales_rep_id
    JOIN sales_regions region ON region.id = rep.region_id
)
SELECT sales_rep_id, region_id,
       count(id) AS num_transactions,
       sum(amount)::DECIMAL(28,2) AS total_amount,
       count(DISTINCT transaction_date)::INT AS active_days
FROM matched
WHERE transaction_date BETWEEN '2023-03-01' AND '2023-06-30'
GROUP BY sales_rep_id, region_id
