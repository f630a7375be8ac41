SELECT order_code,
       last(modified_time ORDER BY stored) FILTER (status = 'Returning' AND shipment_type = 'Return')
           AS start_returning_time,
       first(modified_time ORDER BY stored) FILTER (status = 'Returned' AND shipment_type = 'Return')
           AS completed_returned_time,
       min(created_time) FILTER (status = 'Returned' AND note = 'Đơn hàng chuyển hoàn thành công') AS returned_time
FROM {parcel_events}
GROUP BY order_code
