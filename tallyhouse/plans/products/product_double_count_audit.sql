WITH counted AS (
    SELECT product_id, coalesce(quantity, 0)::BIGINT AS quantity,
           (arrived_at::DATE <= sale_date)::INT + (arrived_at::DATE <= sale_date + 1)::INT AS times
    FROM product_sales
    WHERE sale_date BETWEEN '2023-03-01' AND '2023-06-30'
)
SELECT product_id,
       count(*) FILTER (times = 2) AS rows_twice,
       count(*) FILTER (times = 1) AS rows_once,
       count(*) FILTER (times = 0) AS rows_never,
       sum(quantity)::BIGINT AS true_quantity,
       sum(quantity * times)::BIGINT AS counted_quantity,
       counted_quantity - true_quantity AS excess
FROM counted
GROUP BY product_id
