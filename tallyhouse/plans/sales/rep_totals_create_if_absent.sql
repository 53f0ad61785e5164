WITH shown(build_no, last_day) AS (
    VALUES (1, DATE '2023-04-28'), (2, DATE '2023-04-28'), (3, DATE '2023-06-30')
)
SELECT build_no, sales_rep_id,
       sum(amount)::DECIMAL(28,2) AS total_sales,
       count(amount) AS no_transactions
FROM rep_transactions JOIN shown ON transaction_date <= last_day
GROUP BY build_no, sales_rep_id
