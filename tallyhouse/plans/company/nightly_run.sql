WITH pairs AS (
    SELECT rep.id, rep.region_id
    FROM sales_reps rep JOIN sales_regions region ON region.id = rep.region_id
), targets(job, row_count, refused) AS (
    SELECT 'orders_summary', count(DISTINCT order_date), false
    FROM customer_orders WHERE order_date IN ('2023-04-29', '2023-04-30')
    UNION ALL
    SELECT 'sales_summary', count(DISTINCT (id, region_id)), false
    FROM pairs
    WHERE id IN (
        SELECT sales_rep_id FROM rep_transactions
        WHERE transaction_date IN ('2023-04-29', '2023-04-30')
    )
    UNION ALL
    SELECT 'product_sales_summary', count(*),
           bool_or(products.id IS NULL OR quantity NOT BETWEEN -2147483648 AND 2147483647)
    FROM (
        SELECT product_id, sum(quantity) AS quantity FROM product_sales
        WHERE sale_date IN ('2023-04-29', '2023-04-30') GROUP BY product_id
    ) LEFT JOIN products ON products.id = product_id
    UNION ALL
    SELECT 'sales_rep_report', count(*), false
    FROM pairs WHERE id IN (SELECT sales_rep_id FROM rep_transactions)
    UNION ALL
    SELECT 'store_visits_summary', count(*),
           bool_or(store_id IS NULL OR visitors NOT BETWEEN -2147483648 AND 2147483647)
    FROM (
        SELECT store_id, sum(visitor_count) AS visitors FROM daily_visits
        WHERE visit_date = '2023-04-30' GROUP BY store_id
    )
    UNION ALL
    SELECT 'account_summary', count(DISTINCT account_id), false FROM account_trans
)
SELECT job,
       CASE WHEN refused THEN 'refused' ELSE 'ok' END AS status,
       CASE WHEN refused THEN 0 ELSE row_count END AS row_count
FROM targets
