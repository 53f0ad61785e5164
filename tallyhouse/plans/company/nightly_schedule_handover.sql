WITH dates AS (
    SELECT DATE '2023-03-01' + n::INT AS run_date FROM range(60) AS offsets(n)
    UNION ALL VALUES (DATE '2023-05-06'), (DATE '2023-05-09')
), runs AS (
    SELECT run_date, lag(run_date, 1, DATE '2023-02-28') OVER (ORDER BY run_date) AS previous_date
    FROM dates
), deltas AS (
    SELECT 'orders' AS summary_name, run_date, order_date,
           count(*) AS row_count, sum(total_amount) AS total
    FROM customer_orders JOIN runs ON order_date BETWEEN previous_date AND run_date
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sales' AS summary_name, run_date, sales_rep_id, region_id,
           count(t.id) AS row_count, sum(amount) AS total
    FROM rep_transactions t
    JOIN sales_reps rep ON rep.id = t.sales_rep_id
    JOIN sales_regions region ON region.id = rep.region_id
    JOIN runs ON transaction_date BETWEEN previous_date AND run_date
    GROUP BY ALL
), store_days AS (
    SELECT visit_date, store_id, count(*) AS row_count, sum(visitor_count) AS total
    FROM daily_visits JOIN runs ON visit_date = run_date
    GROUP BY ALL
), refused AS (
    SELECT visit_date FROM store_days
    WHERE store_id IS NULL OR total NOT BETWEEN -2147483648 AND 2147483647
)
SELECT summary_name, order_date, sales_rep_id, region_id, NULL::BIGINT AS store_id,
       sum(row_count)::BIGINT AS row_count,
       (CASE WHEN count(total) = count(*) THEN sum(total) END)::DECIMAL(28, 2) AS total
FROM deltas
GROUP BY ALL
UNION ALL
SELECT 'stores', NULL, NULL, NULL, store_id, row_count, total::DECIMAL(28, 2)
FROM store_days
WHERE visit_date = (SELECT max(run_date) FROM runs WHERE run_date NOT IN (FROM refused))
