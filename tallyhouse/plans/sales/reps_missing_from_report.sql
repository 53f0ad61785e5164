WITH reps AS (
    SELECT rep.id AS sales_rep_id, count(region.id) > 0 AS has_region
    FROM sales_reps rep LEFT JOIN sales_regions region ON region.id = rep.region_id
    WHERE rep.id IS NOT NULL
    GROUP BY rep.id
)
SELECT reps.sales_rep_id, has_region,
       count(t.sales_rep_id) AS transaction_rows,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS unreported_amount
FROM reps LEFT JOIN rep_transactions t ON t.sales_rep_id = reps.sales_rep_id
GROUP BY reps.sales_rep_id, has_region
HAVING NOT has_region OR transaction_rows = 0
