SELECT store_id, visit_date,
       count(*) AS total_visits,
       sum(visitor_count)::BIGINT AS store_visitor_count
FROM daily_visits
WHERE store_id IS NOT NULL AND visit_date <= arrived_at::DATE
GROUP BY store_id, visit_date
QUALIFY visit_date = max(visit_date) OVER (PARTITION BY store_id)
