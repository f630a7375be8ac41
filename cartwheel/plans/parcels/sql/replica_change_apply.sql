SELECT table_name, row_id, change_id AS last_change_id, changes,
       order_code, customer_order_code, status, state, data_status, created_time, modified_time
FROM (
    SELECT 'shipment_requests' AS table_name, request_id AS row_id, * FROM {changed_requests}
    UNION ALL BY NAME
    SELECT 'shipments' AS table_name, shipment_id AS row_id, * FROM {changed_shipments}
)
