SELECT order_date AS summary_date,
       count(*) AS total_orders,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM customer_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
