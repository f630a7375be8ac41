SELECT e.created_time::DATE AS event_day,
       CASE
           WHEN e.data_status = 2 THEN 'deleted'
           WHEN coalesce(e.status, '') = '' THEN 'no_status'
           WHEN e.shipment_id IS NULL AND e.request_id IS NULL THEN 'no_parent'
           WHEN e.shipment_id IS DISTINCT FROM s.shipment_id THEN 'unknown_shipment'
           WHEN e.request_id IS DISTINCT FROM r.request_id THEN 'unknown_request'
           ELSE 'loaded'
       END AS outcome,
       count(DISTINCT event_id) AS event_count, count(*) - count(DISTINCT event_id) AS repeats_dropped
FROM tracking_events e
LEFT JOIN shipments s ON s.shipment_id = e.shipment_id
LEFT JOIN shipment_requests r ON r.request_id = e.request_id
GROUP BY 1, 2
