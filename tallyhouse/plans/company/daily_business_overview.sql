WITH ordered AS (
    SELECT order_date AS business_date, count(*) AS orders, sum(total_amount) AS revenue
    FROM customer_orders GROUP BY ALL
), transacted AS (
    SELECT transaction_date AS business_date, sum(amount) AS sales,
           count(DISTINCT sales_rep_id) AS reps
    FROM rep_transactions GROUP BY ALL
), sold AS (
    SELECT sale_date AS business_date, sum(quantity) AS units FROM product_sales GROUP BY ALL
), visited AS (
    SELECT visit_date AS business_date, sum(visitor_count) AS people,
           count(DISTINCT store_id) AS stores
    FROM daily_visits GROUP BY ALL
)
SELECT business_date,
       coalesce(orders, 0) AS total_orders, revenue::DECIMAL(28,2) AS order_revenue,
       sales::DECIMAL(28,2) AS rep_sales, coalesce(reps, 0) AS active_reps,
       units::BIGINT AS units_sold,
       people::BIGINT AS visitors, coalesce(stores, 0) AS open_stores
FROM ordered
FULL JOIN transacted USING (business_date)
FULL JOIN sold USING (business_date)
FULL JOIN visited USING (business_date)
WHERE business_date IS NOT NULL
