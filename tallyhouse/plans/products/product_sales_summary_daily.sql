WITH RECURSIVE windows(step, first_day, last_day) AS (
    VALUES (1, DATE '-infinity', DATE '2023-04-27'),
           (2, DATE '2023-04-27', DATE '2023-04-28'),
           (3, DATE '2023-04-28', DATE '2023-04-29'),
           (4, DATE '2023-04-29', DATE '2023-04-30')
), deltas AS (
    SELECT step, product_id, sum(quantity) AS total,
           coalesce(product_id IN (SELECT id FROM products), false) AS known
    FROM product_sales JOIN windows ON sale_date BETWEEN first_day AND last_day
    GROUP BY step, product_id
    HAVING known OR step > 1
), states(step, product_id, total) AS (
    -- The row without a product carries an empty summary from step to step.
    SELECT 0, NULL::BIGINT, NULL::HUGEINT
    UNION ALL
    SELECT step, product_id, CASE WHEN refused THEN old_total ELSE new_total END
    FROM (
        SELECT step, product_id, bool_or(stored) AS was_stored,
               sum(total) FILTER (stored) AS old_total,
               CASE WHEN count(total) = count(*) THEN sum(total) END AS new_total,
               coalesce(bool_or(
                   bool_or(NOT known OR total NOT BETWEEN -2147483648 AND 2147483647)
                   OR new_total NOT BETWEEN -2147483648 AND 2147483647
               ) OVER (), false) AS refused
        FROM (
            SELECT step + 1 AS step, product_id, total, true AS known, true AS stored FROM states
            UNION ALL
            SELECT *, false FROM deltas WHERE step = (SELECT max(step) + 1 FROM states)
        )
        GROUP BY step, product_id
    )
    WHERE step <= 4 AND (was_stored OR NOT refused)
)
SELECT product_id, total::INT AS total_quantity
FROM states
WHERE step = 4 AND product_id IS NOT NULL
