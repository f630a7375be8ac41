SELECT DISTINCT ON (shipment_id) shipment_id, event_id, status, state, shipper_id, created_time AS status_time,
       min(created_time) OVER (PARTITION BY shipment_id) AS first_seen_time
FROM tracking_events
WHERE shipment_id IS NOT NULL AND status IS NOT NULL AND data_status IS DISTINCT FROM 2
ORDER BY shipment_id, created_time DESC, event_id DESC
