SELECT visit_id, store_id, visit_date, visitor_count FROM daily_visits
