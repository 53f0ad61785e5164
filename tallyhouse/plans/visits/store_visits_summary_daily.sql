WITH totals AS (
    SELECT visit_date, store_id, count(*) AS visits, sum(visitor_count) AS visitors
    FROM daily_visits
    GROUP BY visit_date, store_id
), accepted AS (
    SELECT DATE '2023-04-28' + n::INT AS run_date FROM range(3) AS days(n)
    EXCEPT
    SELECT visit_date FROM totals
    WHERE store_id IS NULL OR visitors NOT BETWEEN -2147483648 AND 2147483647
)
SELECT store_id, visits::INT AS total_visits, visitors::INT AS store_visitor_count
FROM totals
WHERE visit_date = (SELECT max(run_date) FROM accepted)
