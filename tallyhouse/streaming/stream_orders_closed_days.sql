WITH judged AS (
    SELECT *, order_date IS NULL OR arrived_at::DATE > order_date + 1 AS late FROM customer_orders
)
SELECT order_date AS summary_date,
       count(*) FILTER (NOT late) AS total_orders,
       coalesce(sum(total_amount) FILTER (NOT late), 0)::DECIMAL(28,2) AS total_revenue,
       count(*) FILTER (late) AS late_orders,
       coalesce(sum(total_amount) FILTER (late), 0)::DECIMAL(28,2) AS late_revenue
FROM judged
GROUP BY order_date
