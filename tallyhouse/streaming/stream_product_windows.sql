WITH windowed AS (
    SELECT unnest([sale_date, sale_date + 1]) AS run_date, product_id, quantity
    FROM product_sales
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
)
SELECT run_date, product_id, count(*) AS sale_count, sum(quantity)::BIGINT AS total_quantity
FROM windowed
GROUP BY run_date, product_id
