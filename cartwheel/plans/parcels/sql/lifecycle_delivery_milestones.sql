SELECT order_code,
       last(created_time ORDER BY stored) FILTER (status = 'New' AND state IS NULL AND shipment_type = 'Delivery')
           AS trip_created_time,
       first(modified_time ORDER BY stored) FILTER (status IN ('Onway', 'Active') AND shipment_type = 'Delivery')
           AS start_delivery_time,
       last(created_time ORDER BY stored) FILTER (status = 'SendUnsuccessful') AS delivery_fail_time,
       last(reason ORDER BY stored) FILTER (status = 'SendUnsuccessful') AS delivery_fail_reason,
       (list(modified_time ORDER BY stored) FILTER (status = 'SendUnsuccessful'))[2] AS second_attempt_time,
       first(created_time ORDER BY stored) FILTER (status = 'Completed' AND state IS NULL) AS delivered_time,
       last(status ORDER BY stored) AS updated_status
FROM {parcel_events}
GROUP BY order_code
