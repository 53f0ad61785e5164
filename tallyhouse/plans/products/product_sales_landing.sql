SELECT CASE WHEN arrived_at::DATE < '2023-04-28' THEN 1
            WHEN arrived_at::DATE = '2023-04-28' THEN 2
            ELSE 3
       END AS load_no,
       sale_date,
       count(*) AS row_count,
       sum(quantity)::BIGINT AS total_quantity
FROM product_sales
GROUP BY load_no, sale_date
