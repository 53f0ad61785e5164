SELECT sale_date, product_id,
       count(*) AS sale_count,
       sum(quantity)::BIGINT AS total_quantity,
       max(max(arrived_at)) OVER (PARTITION BY sale_date) >= TIMESTAMP '2023-06-16' AS rewritten
FROM product_sales
WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY sale_date, product_id
