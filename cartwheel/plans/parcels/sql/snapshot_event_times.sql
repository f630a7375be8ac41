SELECT s.shipment_id, t.rider_id,
       (SELECT arg_min(e.created_time, e.event_id) FROM tracking_events e
        WHERE e.shipment_id = s.shipment_id AND e.shipper_id = t.rider_id
          AND e.status = 'Completed' AND e.state IS NULL) AS complete_time,
       (SELECT arg_min(e.created_time, e.event_id) FROM tracking_events e
        WHERE e.shipment_id = s.shipment_id AND e.shipper_id = t.rider_id
          AND e.status = 'Returned' AND e.state IS NULL) AS return_time,
       (SELECT arg_min(e.created_time, e.event_id) FROM shipments p JOIN tracking_events e USING (shipment_id)
        WHERE p.request_id = s.request_id AND p.shipment_type = 'Pickup' AND p.status = 'Pickuped'
          AND p.data_status <> 2 AND e.status = 'Pickuped') AS first_picked_up_time
FROM shipments s LEFT JOIN {trip_rider} t USING (trip_id)
