WITH runs(run_date, remains) AS (
    VALUES (DATE '2023-04-28', true), (DATE '2023-04-28', false),
           (DATE '2023-04-29', true), (DATE '2023-04-30', false)
), deltas AS (
    SELECT product_id, remains, sum(quantity) AS quantity
    FROM product_sales JOIN runs ON sale_date BETWEEN run_date - 1 AND run_date
    WHERE product_id IS NOT NULL
    GROUP BY run_date, remains, product_id
)
SELECT product_id,
       (CASE WHEN count(quantity) = count(*) THEN sum(quantity) END)::BIGINT AS quantity_before,
       bool_or(remains) AS kept,
       (CASE WHEN NOT bool_or(remains AND quantity IS NULL) THEN sum(quantity) FILTER (remains) END
       )::BIGINT AS quantity_after
FROM deltas
GROUP BY product_id
