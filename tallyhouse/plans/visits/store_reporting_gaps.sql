WITH runs AS (
    SELECT DATE '2023-03-01' + n::INT AS run_date FROM range(122) AS days(n)
), reports AS (
    SELECT store_id, visit_date FROM daily_visits
    WHERE store_id IS NOT NULL AND visit_date BETWEEN '2023-03-01' AND '2023-06-30'
), silent AS (
    SELECT store_id, run_date
    FROM (SELECT store_id, min(visit_date) AS opened FROM reports GROUP BY store_id)
    JOIN runs ON run_date > opened
    EXCEPT
    FROM reports
), stretches AS (
    SELECT *, run_date - row_number() OVER (PARTITION BY store_id ORDER BY run_date)::INT AS stretch
    FROM silent
)
SELECT store_id, min(run_date) AS gap_start, max(run_date) AS gap_end,
       count(*)::INT AS missing_days,
       gap_end = '2023-06-30' AS still_open
FROM stretches
GROUP BY store_id, stretch
