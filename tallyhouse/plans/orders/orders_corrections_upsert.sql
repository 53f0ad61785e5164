WITH current_orders AS (
    SELECT * FROM customer_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY arrived_at DESC, total_amount DESC NULLS LAST, order_date DESC NULLS LAST
    ) = 1
)
SELECT order_date AS summary_date,
       count(*) AS total_orders,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM current_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
