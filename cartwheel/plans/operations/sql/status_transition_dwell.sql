SELECT status AS from_status, next_status AS to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY status) AS share, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM {request_steps}
WHERE next_status IS NOT NULL
GROUP BY status, next_status
