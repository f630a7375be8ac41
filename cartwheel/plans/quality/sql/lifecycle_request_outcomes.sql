SELECT request_id, order_code, CASE
    WHEN request_id IN (SELECT request_id FROM {chosen_parcels}) THEN 'included'
    WHEN request_id IN (SELECT request_id FROM {newest_pairs}) THEN 'superseded'
    WHEN data_status = 2 THEN 'deleted'
    WHEN created_time IS NULL OR created_time < DATE '2022-01-01' THEN 'before_start'
    WHEN status IS NULL OR status = 'WrongRequest' THEN 'wrong_request'
    WHEN partner_id IS NULL OR partner_id IN (1037, 1053, 1066, 1067) THEN 'excluded_partner'
    WHEN NOT EXISTS (FROM request_groups g WHERE g.group_id = r.group_id) THEN 'no_group'
    WHEN (SELECT bool_and(s.data_status IS NOT DISTINCT FROM 2) FROM shipments s WHERE s.request_id = r.request_id)
        THEN 'shipments_deleted'
    ELSE 'hidden_by_customer_code'
END AS outcome
FROM shipment_requests r
