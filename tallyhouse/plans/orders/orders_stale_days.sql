WITH days AS (
    SELECT order_date AS summary_date,
           nullif(count(*) FILTER (known), 0) AS stored_total_orders,
           count(*) AS current_total_orders,
           (sum(total_amount) FILTER (known))::DECIMAL(28,2) AS stored_total_revenue,
           sum(total_amount)::DECIMAL(28,2) AS current_total_revenue
    FROM (SELECT *, arrived_at < TIMESTAMP '2023-05-01' AS known FROM customer_orders)
    WHERE order_date IS NOT NULL
    GROUP BY order_date
)
SELECT summary_date,
       CASE WHEN stored_total_orders IS NULL THEN 'missing' ELSE 'outdated' END AS finding,
       * EXCLUDE (summary_date)
FROM days
WHERE stored_total_orders IS DISTINCT FROM current_total_orders
