SELECT as_of, status, count(*) AS requests, coalesce(sum(cod), 0)::DECIMAL(28, 2) AS total_cod
FROM (
    SELECT cutoff::DATE AS as_of, r.request_id, r.cod, last(e.status ORDER BY e.created_time, e.event_id) AS status
    FROM generate_series(TIMESTAMP '2022-02-01', TIMESTAMP '2022-07-01', INTERVAL 1 MONTH) cutoffs (cutoff)
    JOIN {live_requests} r ON r.created_time < cutoff AND r.created_time >= cutoff - INTERVAL 60 DAYS
    LEFT JOIN {live_events} e ON e.request_id = r.request_id AND e.status IS NOT NULL AND e.created_time < cutoff
    GROUP BY 1, 2, 3
)
GROUP BY as_of, status
