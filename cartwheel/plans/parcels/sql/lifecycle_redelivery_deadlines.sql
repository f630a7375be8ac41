WITH arrivals AS (
    SELECT request_id, min(created_time) AS arrived
    FROM {request_events}
    WHERE hub_kind = 'local' AND after_failure
    GROUP BY request_id
)
SELECT request_id, arrived AS redelivery_inbound_time, arrived::DATE + due AS expected_delivery_time
FROM shipment_requests
LEFT JOIN arrivals USING (request_id)
LEFT JOIN {deadline_bands} ON step = 'redelivery' AND arrived::TIME BETWEEN opens AND closes
