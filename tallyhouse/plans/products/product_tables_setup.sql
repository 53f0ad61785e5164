WITH loaded_sales AS (
    SELECT * FROM product_sales
    WHERE NOT EXISTS (
        SELECT 1 FROM product_sales ANTI JOIN products ON products.id = product_id
        WHERE product_id IS NOT NULL
    )
), cells AS (
    SELECT 'products' AS table_name, unnest(['id', 'name', 'price']) AS column_name,
           unnest([id::TEXT, name, price::TEXT]) AS cell
    FROM products
    UNION ALL
    SELECT 'product_sales', unnest(['id', 'product_id', 'quantity', 'sale_date']),
           unnest([id::TEXT, product_id::TEXT, quantity::TEXT, sale_date::TEXT])
    FROM loaded_sales
), declared(table_name, column_name) AS (
    SELECT 'products', unnest(['id', 'name', 'price'])
    UNION ALL SELECT 'product_sales', unnest(['id', 'product_id', 'quantity', 'sale_date'])
    UNION ALL SELECT 'product_sales_summary', unnest(['product_id', 'total_quantity'])
)
SELECT table_name, column_name,
       count(cells.table_name) AS row_count,
       count(cells.table_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
