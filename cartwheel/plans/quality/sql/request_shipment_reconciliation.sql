SELECT coalesce(r.request_id, s.request_id) AS request_id, s.shipment_id,
       CASE
           WHEN s.shipment_id IS NULL THEN 'no_shipment'
           WHEN r.request_id IS NULL THEN 'no_request'
           WHEN r.order_code IS DISTINCT FROM s.order_code THEN 'code_mismatch'
       END AS finding,
       r.order_code AS request_code, s.order_code AS shipment_code
FROM (FROM shipment_requests WHERE data_status IS DISTINCT FROM 2) r
FULL JOIN (FROM shipments WHERE data_status IS DISTINCT FROM 2) s ON s.request_id = r.request_id
WHERE finding IS NOT NULL
