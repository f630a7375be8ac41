WITH times AS (
    SELECT order_code, min(created_time) FILTER (status IN ('Active', '3pls_picking')) AS carrier_assign_time,
           min(created_time) FILTER (status = 'Pickuped') AS carrier_pickup_time,
           min(created_time) FILTER (status = 'Returned') AS carrier_return_time
    FROM {parcel_events}
    WHERE is_3pl = 1 AND created_time >= TIMESTAMP '2022-01-01'
    GROUP BY order_code
)
SELECT request_id, shipment_id, rider_name, unnest(if(carrier_assign_time IS NOT NULL, details, NULL)),
       carrier_assign_time, carrier_pickup_time, carrier_return_time
FROM {carrier_details} LEFT JOIN times USING (order_code)
