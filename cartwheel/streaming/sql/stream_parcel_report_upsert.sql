WITH winners AS (
    SELECT DISTINCT ON (order_code) order_code, shipment_id, request_id, status AS shipment_status,
           created_time AS last_updated_time
    FROM shipments
    WHERE order_code IS NOT NULL AND data_status IS DISTINCT FROM 2
    ORDER BY order_code, created_time DESC NULLS LAST, shipment_id DESC
)
SELECT winners.*, cod, weight FROM winners LEFT JOIN parcel_report USING (order_code)
UNION ALL
SELECT order_code, NULL, request_id, shipment_status, last_updated_time, cod, weight
FROM parcel_report ANTI JOIN winners USING (order_code)
