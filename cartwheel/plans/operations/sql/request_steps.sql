-- The events of each request that have a status, numbered in the order they happened, with the next one.
SELECT *, row_number() OVER in_order AS number, lag(status) OVER in_order AS status_before,
       lead(status) OVER in_order AS next_status, lead(created_time) OVER in_order AS next_time,
       epoch(next_time - created_time) / 3600 AS hours
FROM {live_events}
WHERE request_id IS NOT NULL AND status IS NOT NULL
WINDOW in_order AS (PARTITION BY request_id ORDER BY created_time, event_id)
