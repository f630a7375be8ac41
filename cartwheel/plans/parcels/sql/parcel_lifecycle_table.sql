SELECT p.*, r.customer_order_code, s.tracking_number, status_code, status_label, s.state AS shipment_state,
       updated_status, partner_name, sender_name, sender_phone, receiver_name, receiver_phone, rider_name,
       coalesce(r.pickup_city, r.receiver_city) AS city, pickup_district, pickup_ward, pickup_address,
       receiver_district, receiver_ward, receiver_address,
       (SELECT x.store_name FROM partner_stores x WHERE x.store_id = r.store_id) AS store_name,
       (SELECT x.store_name FROM partner_stores x WHERE x.store_id = r.pickup_store_id) AS pickup_store_name,
       (SELECT x.store_name FROM partner_stores x WHERE x.store_id = r.delivery_store_id) AS delivery_store_name,
       service_class, master_code, package_quantity, package_description, is_returnable,
       r.created_time AS request_time, s.created_time AS shipment_time, shipped_time,
       pickup_attempts, delivery_attempts, last_pickup_attempt_time,
       pickup.* EXCLUDE (order_code), outward.* EXCLUDE (request_id),
       trip_created_time, start_delivery_time, delivery_fail_time, delivery_fail_reason, second_attempt_time,
       redelivery_inbound_time, delivered_time, return_transfer_start_time, return_transfer_end_time,
       if(s.status = 'Returned' AND is_returnable = 1, return_transfer_start_time, NULL) AS returnable_transfer_time,
       homeward.* EXCLUDE (request_id), returns.* EXCLUDE (order_code), closed_time, canceled_time, compensation_time,
       carrier.* EXCLUDE (request_id, shipment_id, rider_name), raw_status, carrier_status,
       expected_pickup_time, expected_rod_time, expected_send_transfer_time, expected_return_transfer_time,
       expected_delivery_time
FROM {chosen_parcels} p
JOIN shipment_requests r ON r.request_id = p.request_id
JOIN request_groups g ON g.group_id = r.group_id
LEFT JOIN shipments s ON s.shipment_id = p.shipment_id
JOIN {lifecycle_status_codes} codes
    ON codes.request_id = p.request_id AND codes.shipment_id IS NOT DISTINCT FROM p.shipment_id
JOIN {lifecycle_closing_times} closing
    ON closing.request_id = p.request_id AND closing.shipment_id IS NOT DISTINCT FROM p.shipment_id
JOIN {lifecycle_carrier_milestones} carrier
    ON carrier.request_id = p.request_id AND carrier.shipment_id IS NOT DISTINCT FROM p.shipment_id
JOIN {lifecycle_hub_send_milestones} outward ON outward.request_id = p.request_id
JOIN {lifecycle_hub_return_milestones} homeward ON homeward.request_id = p.request_id
JOIN {lifecycle_pickup_deadlines} booking ON booking.request_id = p.request_id
JOIN {lifecycle_deadlines_after_pickup} collected ON collected.request_id = p.request_id
JOIN {lifecycle_return_transfer_deadlines} transfer ON transfer.request_id = p.request_id
JOIN {lifecycle_redelivery_deadlines} redelivery ON redelivery.request_id = p.request_id
LEFT JOIN {lifecycle_pickup_milestones} pickup ON pickup.order_code = r.order_code
LEFT JOIN {lifecycle_delivery_milestones} delivery ON delivery.order_code = r.order_code
LEFT JOIN {lifecycle_return_milestones} returns ON returns.order_code = r.order_code
LEFT JOIN (
    SELECT order_code, raw_status, min(carrier_status) AS carrier_status FROM {lifecycle_carrier_status} GROUP BY ALL
) reported ON reported.order_code = r.order_code
