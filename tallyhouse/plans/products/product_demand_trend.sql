WITH sold AS (
    SELECT product_id, sale_date - DATE '2023-03-01' AS x, sum(quantity) AS y
    FROM product_sales
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL
      AND sale_date BETWEEN '2023-03-01' AND '2023-06-30'
    GROUP BY product_id, sale_date
), grid AS (
    SELECT product_id, unnest(range(122)) AS x FROM (SELECT DISTINCT product_id FROM sold)
)
SELECT product_id,
       count(y)::INT AS days_sold,
       regr_slope(coalesce(y, 0), x) AS slope,
       regr_intercept(coalesce(y, 0), x) AS intercept,
       intercept + 122 * slope AS next_day_quantity
FROM grid LEFT JOIN sold USING (product_id, x)
GROUP BY product_id
