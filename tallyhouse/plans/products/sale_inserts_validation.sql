WITH screened AS (
    SELECT row_no, id,
           CASE WHEN NOT regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR sale_date < '0001'
                     OR (sale_date IS NOT NULL AND TRY_CAST(sale_date AS DATE) IS NULL)
                     THEN 'bad_date'
                WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity_overflow'
                WHEN id IS NULL THEN 'null_id'
                WHEN id IN (SELECT id FROM product_sales) THEN 'duplicate_id'
           END AS fault,
           product_id IS NULL OR product_id IN (SELECT id FROM products) AS product_passes
    FROM product_sale_inserts
)
SELECT row_no, id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_no > min(row_no) FILTER (fault IS NULL AND product_passes)
                          OVER (PARTITION BY id) THEN 'duplicate_id'
            WHEN NOT product_passes THEN 'unknown_product'
            ELSE 'accepted'
       END AS verdict
FROM screened
