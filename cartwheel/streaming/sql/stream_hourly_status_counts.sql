SELECT date_trunc('hour', created_time) AS hour_start, status, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (is_3pl = 1) AS carrier_events
FROM tracking_events
WHERE data_status IS DISTINCT FROM 2
GROUP BY 1, 2
