SELECT sale_date,
       row_number() OVER (PARTITION BY sale_date ORDER BY sum(quantity) DESC, min(id))::INT AS rank,
       product_id,
       sum(quantity)::BIGINT AS total_quantity,
       count(*) AS sale_count
FROM product_sales
WHERE sale_date IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY sale_date, product_id
QUALIFY rank <= 10
