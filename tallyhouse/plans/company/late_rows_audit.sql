WITH delays(table_name, days) AS (
    SELECT 'customer_orders', arrived_at::DATE - order_date FROM customer_orders
    UNION ALL SELECT 'rep_transactions', arrived_at::DATE - transaction_date FROM rep_transactions
    UNION ALL SELECT 'product_sales', arrived_at::DATE - sale_date FROM product_sales
    UNION ALL SELECT 'daily_visits', arrived_at::DATE - visit_date FROM daily_visits
    UNION ALL SELECT 'account_trans', arrived_at::DATE - trans_date FROM account_trans
)
SELECT table_name, days::INT AS days_late, count(*) AS row_count,
       CASE WHEN days IS NOT NULL
            THEN sum(count(days)) OVER (PARTITION BY table_name ORDER BY days)
                 / sum(count(days)) OVER (PARTITION BY table_name)
       END AS share_within
FROM delays
GROUP BY table_name, days
