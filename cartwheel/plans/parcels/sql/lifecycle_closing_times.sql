SELECT r.request_id, s.shipment_id,
       (SELECT if(count(e.modified_time) = count(*), min(e.modified_time), NULL) FROM tracking_events e
        WHERE e.shipment_id = s.shipment_id AND e.status = 'Completed' AND e.data_status <> 2) AS closed_time,
       (SELECT min(e.created_time) FROM tracking_events e
        WHERE e.request_id = r.request_id AND e.status = 'Canceled') AS canceled_time,
       (SELECT min(e.created_time) FROM tracking_events e
        WHERE e.request_id = r.request_id AND e.state = 'compensation') AS compensation_time
FROM shipment_requests r LEFT JOIN shipments s USING (request_id)
