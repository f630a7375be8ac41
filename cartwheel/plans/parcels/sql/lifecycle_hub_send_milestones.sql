WITH hand_overs AS (
    SELECT order_code,
           first(created_time ORDER BY stored) FILTER (status = 'handing_over') AS first_handing_over_time,
           first(created_time ORDER BY stored) FILTER (status = 'handed_over') AS first_handed_over_time,
           last(modified_time ORDER BY stored) FILTER (status = 'handing_over') AS last_handing_over_time
    FROM {parcel_events}
    GROUP BY order_code
), centres AS (
    SELECT request_id, first(created_time ORDER BY modified_time NULLS FIRST, event_id) AS centre_send_in_time,
           if(count(next_created_time) = count(*), min(next_created_time), NULL) AS centre_send_out_time
    FROM {request_events}
    WHERE hub_kind = 'centre' AND created_time > TIMESTAMP '2022-01-01'
    GROUP BY request_id
)
SELECT r.request_id, hand_overs.* EXCLUDE (order_code), centre_send_in_time, centre_send_out_time
FROM shipment_requests r LEFT JOIN hand_overs USING (order_code) LEFT JOIN centres USING (request_id)
