WITH pairs AS (
    SELECT r.request_id, s.shipment_id, r.* EXCLUDE (request_id), g.partner_name, g.sender_phone,
           s.send_fail_reason, s.pickup_fail_reason, s.tracking_number,
           greatest(r.modified_time, s.modified_time) AS last_updated_time
    FROM shipment_requests r
    JOIN request_groups g USING (group_id)
    LEFT JOIN shipments s ON s.request_id = r.request_id AND s.data_status <> 2
    WHERE r.created_time >= TIMESTAMP '2022-05-02'
      AND r.data_status IS DISTINCT FROM 2 AND g.data_status IS DISTINCT FROM 2
    QUALIFY s.order_code IS NULL OR s.shipment_id = max(s.shipment_id) OVER (PARTITION BY s.order_code)
), times AS (
    SELECT order_code, min(created_time) FILTER (status IN ('Active', '3pls_picking')) AS carrier_assign_time,
           min(created_time) FILTER (status = 'Pickuped') AS carrier_pickup_time
    FROM {parcel_events}
    WHERE is_3pl = 1 AND created_time >= TIMESTAMP '2022-05-02'
    GROUP BY order_code
), described AS (
    -- Here a request whose shipments are all deleted is one without shipments.
    WITH shipments AS (FROM shipments WHERE data_status <> 2)
    SELECT codes.*, c.rider_name, c.details
    FROM {snapshot_status_codes} codes
    JOIN {carrier_details} c ON c.request_id = codes.request_id AND c.shipment_id IS NOT DISTINCT FROM codes.shipment_id
)
SELECT p.request_id, p.shipment_id, p.order_code, customer_order_code, created_time, shipped_time, service_type, cod,
       weight, is_returnable, pickup_attempts, delivery_attempts, return_attempts, package_description,
       package_quantity, pickup_city, pickup_district, pickup_ward, pickup_address, receiver_city, receiver_district,
       receiver_ward, receiver_address, receiver_name, receiver_phone, partner_name, sender_phone, send_fail_reason,
       pickup_fail_reason, tracking_number, coalesce(value_manifest, value_goods) AS goods_value, last_updated_time,
       if(need_redelivery = 1, 'YES', 'NO') AS redelivery, store_name, rider_name,
       if((SELECT last(e.status ORDER BY e.event_id) FROM tracking_events e WHERE e.request_id = p.request_id)
          = 'handing_over', 1, 0) AS is_on_transit,
       status_code, status_label, complete_time, return_time, first_picked_up_time, merchant_id, merchant_name,
       unnest(if(carrier_assign_time IS NOT NULL, details, NULL)), carrier_assign_time, carrier_pickup_time
FROM pairs p
JOIN described d ON d.request_id = p.request_id AND d.shipment_id IS NOT DISTINCT FROM p.shipment_id
JOIN {snapshot_sender_owners} USING (group_id)
LEFT JOIN {snapshot_event_times} t ON t.shipment_id = p.shipment_id
LEFT JOIN partner_stores USING (store_id)
LEFT JOIN times USING (order_code)
