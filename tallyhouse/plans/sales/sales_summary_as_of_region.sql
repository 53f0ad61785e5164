WITH credited AS (
    SELECT t.*, (
        SELECT region_id FROM rep_region_history h
        WHERE h.sales_rep_id = t.sales_rep_id
          AND (valid_from IS NULL OR valid_from <= t.transaction_date)
          AND (valid_to IS NULL OR valid_to >= t.transaction_date)
        ORDER BY assignment_id DESC LIMIT 1
    ) AS region_id
    FROM rep_transactions t
    WHERE transaction_date IS NOT NULL
)
SELECT sales_rep_id, region_id, count(id) AS num_transactions,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM credited
WHERE region_id IN (SELECT id FROM sales_regions)
GROUP BY ALL
