SELECT DISTINCT order_code, m.carrier_status, event_id, status AS raw_status
FROM (
    FROM {parcel_events}
    WHERE is_3pl = 1 AND created_time >= TIMESTAMP '2022-01-01'
    QUALIFY event_id = max(event_id) OVER (PARTITION BY order_code)
)
LEFT JOIN carrier_status_map m ON m.raw_status = status
