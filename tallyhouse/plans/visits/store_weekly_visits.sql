WITH days AS (
    SELECT store_id, visit_date, count(*) AS visits, sum(visitor_count) AS day_visitors
    FROM daily_visits
    WHERE store_id IS NOT NULL AND visit_date IS NOT NULL AND visitor_count IS NOT NULL
    GROUP BY store_id, visit_date
), weeks AS (
    SELECT store_id, date_trunc('week', visit_date)::DATE AS week_start,
           count(*)::INT AS days_reported,
           sum(visits)::BIGINT AS total_visits,
           sum(day_visitors)::BIGINT AS visitors,
           first(visit_date ORDER BY day_visitors DESC, visit_date) AS busiest_date
    FROM days
    GROUP BY store_id, week_start
)
SELECT this.*, this.visitors - earlier.visitors AS change_on_week
FROM weeks this
LEFT JOIN weeks earlier
  ON earlier.store_id = this.store_id AND earlier.week_start = this.week_start - 7
