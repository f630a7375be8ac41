SELECT r.request_id, r.order_code, r.partner_id, last(e.status ORDER BY e.created_time, e.event_id) AS last_status,
       coalesce(max(e.created_time), r.created_time) AS last_activity_time,
       epoch(TIMESTAMP '2022-07-01' - last_activity_time) / 3600 AS idle_hours
FROM {live_requests} r
LEFT JOIN {live_events} e ON e.request_id = r.request_id AND e.created_time < DATE '2022-07-01'
WHERE r.created_time >= DATE '2022-05-02' AND coalesce(r.status, '') NOT IN ('Canceled', 'WrongRequest')
GROUP BY r.request_id, r.order_code, r.partner_id, r.created_time
HAVING count(*) FILTER (e.status IN ('Completed', 'Canceled', 'Returning')) = 0 AND idle_hours > 72
