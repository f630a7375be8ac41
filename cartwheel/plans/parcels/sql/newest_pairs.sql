-- The pairs in the lifecycle table's scope that are the newest of their customer code, or have none.
SELECT coalesce(r.order_code, s.order_code) AS order_code, r.request_id, r.partner_id, g.sender_id,
       r.status AS request_status, r.state AS request_state, s.status AS shipment_status, r.cod, r.weight,
       r.receiver_city, greatest(r.created_time, s.created_time) AS last_updated_time, s.shipment_id
FROM shipment_requests r
JOIN request_groups g USING (group_id)
LEFT JOIN shipments s USING (request_id)
WHERE r.created_time >= TIMESTAMP '2022-01-01' AND r.status <> 'WrongRequest'
  AND r.partner_id NOT IN (1037, 1053, 1066, 1067)
  AND r.data_status IS DISTINCT FROM 2 AND s.data_status IS DISTINCT FROM 2
QUALIFY s.customer_order_code IS NULL OR s.shipment_id = first_value(s.shipment_id)
    OVER (PARTITION BY s.customer_order_code ORDER BY s.created_time DESC NULLS LAST, s.shipment_id DESC)
