WITH reps AS (
    SELECT rep.id AS sales_rep_id, count(region.id) AS matches
    FROM sales_reps rep LEFT JOIN sales_regions region ON region.id = rep.region_id
    GROUP BY rep.id
)
SELECT date_trunc('month', transaction_date)::DATE AS sales_month,
       CASE WHEN sales_rep_id IS NULL THEN 'null_rep'
            WHEN matches IS NULL THEN 'unknown_rep'
            WHEN matches = 0 THEN 'no_region'
            WHEN matches = 1 THEN 'counted_once'
            ELSE 'multiplied'
       END AS outcome,
       count(*) AS row_count, count(id) AS id_count, count(amount) AS amount_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       coalesce(sum(amount::DECIMAL(28,2) * matches), 0)::DECIMAL(28,2) AS reported_amount
FROM rep_transactions LEFT JOIN reps USING (sales_rep_id)
GROUP BY sales_month, outcome
