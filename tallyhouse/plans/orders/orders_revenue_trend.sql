WITH runs AS (
    SELECT DATE '2023-03-01' + n::INT AS run_date FROM range(122) AS days(n)
), days AS (
    SELECT run_date AS summary_date,
           count(order_date) AS total_orders,
           coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS total_revenue
    FROM runs LEFT JOIN customer_orders ON order_date = run_date
    GROUP BY run_date
)
SELECT d.*,
       (SELECT sum(total_revenue) FROM days
        WHERE summary_date BETWEEN d.summary_date - 6 AND d.summary_date
       )::DECIMAL(28,2) AS revenue_7d,
       (SELECT sum(total_revenue) FROM days
        WHERE summary_date BETWEEN date_trunc('month', d.summary_date) AND d.summary_date
       )::DECIMAL(28,2) AS revenue_month_to_date,
       (d.total_revenue - week_ago.total_revenue)::DECIMAL(28,2) AS change_on_week
FROM days d LEFT JOIN days week_ago ON week_ago.summary_date = d.summary_date - 7
