WITH stored AS (
    FROM product_sales WHERE product_id IS NULL OR product_id IN (SELECT id FROM products)
), sold AS (
    SELECT product_id, count(*) AS sales, max(sale_date) AS last_sale
    FROM stored WHERE product_id IS NOT NULL GROUP BY product_id
), screened AS (
    SELECT row_no, id, product_id,
           id IS NOT NULL AND id NOT IN (SELECT id FROM stored)
           AND (product_id IS NULL OR product_id IN (SELECT product_id FROM sold))
           AND coalesce(quantity BETWEEN -2147483648 AND 2147483647, true)
           AND (sale_date IS NULL
                OR regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND sale_date >= '0001' AND TRY_CAST(sale_date AS DATE) IS NOT NULL) AS passes
    FROM product_sale_inserts
), offered AS (
    SELECT product_id, count(*) AS offers, count(*) FILTER (row_no = first_row) AS accepted
    FROM (SELECT *, min(row_no) FILTER (passes) OVER (PARTITION BY id) AS first_row FROM screened)
    GROUP BY product_id
)
SELECT id AS product_id,
       CASE WHEN sales IS NULL THEN 'deleted'
            WHEN last_sale >= DATE '2023-06-01' THEN 'active'
            ELSE 'blocked'
       END AS status,
       CASE WHEN sales > 0 THEN name END AS name,
       CASE WHEN sales > 0 THEN price END AS price,
       coalesce(sales, 0) + coalesce(accepted, 0) AS stored_sales,
       coalesce(offers - accepted, 0) AS refused_sales
FROM products
LEFT JOIN sold ON sold.product_id = id
LEFT JOIN offered ON offered.product_id = id
