WITH valued AS (
    SELECT p.id AS product_id, name,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           total_quantity * price::DECIMAL(38,2) AS revenue
    FROM products p LEFT JOIN product_sales ON product_id = p.id
    GROUP BY p.id, name, price
)
SELECT *,
       CASE WHEN revenue IS NOT NULL THEN rank() OVER best END AS revenue_rank,
       CASE WHEN revenue IS NOT NULL THEN sum(revenue) OVER best END AS cumulative_revenue
FROM valued
WINDOW best AS (ORDER BY revenue DESC NULLS LAST)
