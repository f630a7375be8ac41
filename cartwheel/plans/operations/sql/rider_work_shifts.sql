WITH gaps AS (
    SELECT *, created_time - lag(created_time) OVER (PARTITION BY shipper_id ORDER BY created_time) AS gap
    FROM {live_events}
    WHERE shipper_id IS NOT NULL
), shifts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 4 HOURS) OVER (PARTITION BY shipper_id ORDER BY created_time) AS shift
    FROM gaps
)
SELECT shipper_id, min(created_time) AS shift_start, max(created_time) AS shift_end, count(*) AS event_count,
       count(DISTINCT shipment_id) AS shipment_count
FROM shifts
GROUP BY shipper_id, shift
