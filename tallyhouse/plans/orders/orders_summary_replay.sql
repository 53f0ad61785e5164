WITH runs AS (
    SELECT DATE '2023-03-01' + n::INT AS run_date FROM range(122) AS days(n)
)
SELECT order_date AS summary_date,
       count(*) AS total_orders,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM customer_orders JOIN runs ON order_date BETWEEN run_date - 1 AND run_date
GROUP BY order_date
