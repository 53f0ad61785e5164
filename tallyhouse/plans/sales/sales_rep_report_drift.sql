WITH reps AS (
    SELECT sales_rep_id,
           CASE WHEN bool_or(known) THEN 'outdated' ELSE 'missing' END AS finding,
           (sum(amount) FILTER (known))::DECIMAL(28,2) AS stored_total_sales,
           sum(amount)::DECIMAL(28,2) AS current_total_sales,
           CASE WHEN bool_or(known) THEN count(amount) FILTER (known) END AS stored_no_transactions,
           count(amount) AS current_no_transactions
    FROM (SELECT *, arrived_at < TIMESTAMP '2023-06-01' AS known FROM rep_transactions)
    WHERE sales_rep_id IN (
        SELECT rep.id FROM sales_reps rep JOIN sales_regions region ON region.id = rep.region_id
    )
    GROUP BY sales_rep_id
)
SELECT * FROM reps WHERE stored_no_transactions IS DISTINCT FROM current_no_transactions
