WITH RECURSIVE runs AS (
    SELECT n::INT + 1 AS step, DATE '2023-03-01' + n::INT AS run_date FROM range(122) AS days(n)
), deltas AS (
    SELECT step, product_id, sum(quantity) AS total, 1 AS applied,
           coalesce(product_id IN (SELECT id FROM products), false) AS known
    FROM product_sales JOIN runs ON sale_date BETWEEN run_date - 1 AND run_date
    GROUP BY step, product_id
), states(step, product_id, total, applied) AS (
    -- The row without a product carries an empty summary from step to step.
    SELECT 0, NULL::BIGINT, NULL::HUGEINT, 0::HUGEINT
    UNION ALL
    SELECT step, product_id,
           CASE WHEN refused THEN old_total ELSE new_total END,
           CASE WHEN refused THEN old_applied ELSE new_applied END
    FROM (
        SELECT step, product_id, bool_or(stored) AS was_stored,
               sum(total) FILTER (stored) AS old_total,
               CASE WHEN count(total) = count(*) THEN sum(total) END AS new_total,
               sum(applied) FILTER (stored) AS old_applied,
               sum(applied) AS new_applied,
               coalesce(bool_or(
                   bool_or(NOT known OR total NOT BETWEEN -2147483648 AND 2147483647)
                   OR new_total NOT BETWEEN -2147483648 AND 2147483647
               ) OVER (), false) AS refused
        FROM (
            SELECT * REPLACE (step + 1 AS step), true AS known, true AS stored FROM states
            UNION ALL
            SELECT *, false FROM deltas WHERE step = (SELECT max(step) + 1 FROM states)
        )
        GROUP BY step, product_id
    )
    WHERE step <= 122 AND (was_stored OR NOT refused)
)
SELECT product_id, total::INT AS total_quantity, applied::INT AS runs_applied
FROM states
WHERE step = 122 AND product_id IS NOT NULL
