SELECT created_time::DATE AS event_day, count(*) AS event_count, count(*) FILTER (hours > 1) AS late_events,
       max(hours) AS max_lag_hours, count(*) FILTER (overtaken) AS out_of_order
FROM (
    SELECT created_time, epoch(modified_time - created_time) / 3600 AS hours, EXISTS (
        FROM tracking_events o
        WHERE o.request_id = e.request_id AND o.event_id < e.event_id AND o.created_time > e.created_time
    ) AS overtaken
    FROM (SELECT DISTINCT * FROM tracking_events) e
)
GROUP BY 1
