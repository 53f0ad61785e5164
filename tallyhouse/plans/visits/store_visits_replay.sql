WITH runs AS (
    SELECT DATE '2023-03-01' + n::INT AS run_date FROM range(122) AS days(n)
), refused AS (
    SELECT visit_date FROM daily_visits
    GROUP BY visit_date, store_id
    HAVING store_id IS NULL OR sum(visitor_count) NOT BETWEEN -2147483648 AND 2147483647
), judged AS (
    SELECT run_date,
           CASE WHEN run_date IN (SELECT visit_date FROM refused) THEN 'refused'
                WHEN run_date IN (SELECT visit_date FROM daily_visits) THEN 'replaced'
                ELSE 'emptied'
           END AS status
    FROM runs
), shown AS (
    SELECT *, max(run_date) FILTER (status <> 'refused') OVER (ORDER BY run_date) AS shown_date
    FROM judged
)
SELECT run_date, status, shown_date,
       count(DISTINCT store_id) AS store_count,
       count(visit_date) AS total_visits,
       coalesce(sum(visitor_count), 0)::BIGINT AS visitors
FROM shown LEFT JOIN daily_visits ON visit_date = shown_date
GROUP BY run_date, status, shown_date
