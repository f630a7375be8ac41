WITH stays AS (
    SELECT note AS hub, created_time AS begins, next_time AS ends, hours
    FROM {request_steps}
    WHERE status = 'handed_over' AND note <> '' AND next_time IS NOT NULL
)
SELECT hub, begins::DATE AS day, count(*) AS arrivals, avg(hours) AS avg_stay_hours,
       max((SELECT count(*) FROM stays o WHERE o.hub = s.hub AND o.begins <= s.begins AND s.begins < o.ends))
           AS peak_load
FROM stays s
GROUP BY 1, 2
