WITH windows(first_day, last_day) AS (
    VALUES (DATE '-infinity', DATE '2023-04-27'),
           (DATE '2023-04-27', DATE '2023-04-28'),
           (DATE '2023-04-28', DATE '2023-04-29'),
           (DATE '2023-04-29', DATE '2023-04-30')
), deltas AS (
    SELECT order_date, count(*) AS orders, sum(total_amount) AS revenue
    FROM customer_orders JOIN windows ON order_date BETWEEN first_day AND last_day
    GROUP BY last_day, order_date
)
SELECT order_date AS summary_date,
       sum(orders)::BIGINT AS total_orders,
       (CASE WHEN count(revenue) = count(*) THEN sum(revenue) END)::DECIMAL(28,2) AS total_revenue
FROM deltas
GROUP BY order_date
