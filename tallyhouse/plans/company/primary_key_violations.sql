WITH keyed(table_name, key_value, contents) AS (
    SELECT 'customer_orders', order_id, [order_date::TEXT, total_amount::TEXT] FROM customer_orders
    UNION ALL
    SELECT 'rep_transactions', id, [sales_rep_id::TEXT, amount::TEXT, transaction_date::TEXT]
    FROM rep_transactions
    UNION ALL
    SELECT 'account_trans', trans_id, [account_id::TEXT, amount::TEXT, trans_date::TEXT]
    FROM account_trans
    UNION ALL
    SELECT 'sales_reps', id, [name, region_id::TEXT] FROM sales_reps
    UNION ALL
    SELECT 'sales_regions', id, [name] FROM sales_regions
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT contents) AS variants
FROM keyed
GROUP BY table_name, key_value
HAVING row_count > 1 OR key_value IS NULL
