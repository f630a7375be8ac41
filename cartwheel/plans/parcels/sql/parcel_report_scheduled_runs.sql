WITH sources AS (
    SELECT *, 1 AS last_run FROM {parcel_lifecycle_table}
    UNION ALL
    SELECT *, 2 FROM (
        WITH request_changes AS (FROM main.request_changes WHERE change_time < DATE '2022-07-04'),
             shipment_changes AS (FROM main.shipment_changes WHERE change_time < DATE '2022-07-04')
        FROM {changed_lifecycle_table}
    )
    UNION ALL
    SELECT *, 3 FROM {changed_lifecycle_table}
), written AS MATERIALIZED (
    SELECT *, if(order_code IS NULL, last_run, min(last_run) OVER (PARTITION BY order_code)) AS first_run
    FROM sources
    QUALIFY order_code IS NULL OR last_run = max(last_run) OVER (PARTITION BY order_code)
)
SELECT order_code, request_id, partner_id, sender_id, request_status, request_state, shipment_status, cod, weight,
       receiver_city, last_updated_time, shipment_id, status_code, picked_up_time, delivered_time,
       redelivery_inbound_time, expected_delivery_time, centre_return_in_time, centre_return_out_time,
       first_run, last_run
FROM (
    SELECT w.* REPLACE (if(p.order_code IS NULL, first_run, 0) AS first_run)
    FROM written w LEFT JOIN parcel_report p ON p.order_code = w.order_code
    UNION ALL BY NAME
    SELECT *, 0 AS first_run, 0 AS last_run FROM parcel_report ANTI JOIN written USING (order_code)
)
