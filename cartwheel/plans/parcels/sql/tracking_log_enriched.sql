SELECT e.event_id, e.request_id, e.status, e.state, e.created_time, e.modified_time,
       s.order_code, s.shipment_type, r.service_type, first_rank, last_rank,
       next_created_time, return_confirmed_time, hub_kind
FROM {request_events} e
LEFT JOIN shipments s ON s.shipment_id = e.shipment_id
LEFT JOIN shipment_requests r ON r.request_id = e.request_id
LEFT JOIN (
    SELECT event_id, (row_number() OVER (PARTITION BY order_code, status ORDER BY stored))::INT AS first_rank,
           (row_number() OVER (PARTITION BY order_code, status ORDER BY stored DESC))::INT AS last_rank
    FROM {parcel_events}
    WHERE status IS NOT NULL
) USING (event_id)
