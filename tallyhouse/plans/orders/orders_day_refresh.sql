SELECT order_date AS summary_date,
       count(*) AS total_orders,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM customer_orders
WHERE order_date IS NOT NULL
  AND (arrived_at < TIMESTAMP '2023-05-01' OR order_date IN ('2023-04-28', '2023-04-30'))
GROUP BY order_date
