SELECT path, count(*) AS requests, count(*) / sum(count(*)) OVER () AS share, avg(hours) AS avg_hours
FROM (
    SELECT string_agg(status, '>' ORDER BY number) FILTER (status IS DISTINCT FROM status_before) AS path,
           epoch(max(created_time) - min(created_time)) / 3600 AS hours
    FROM {request_steps}
    GROUP BY request_id
)
GROUP BY path
