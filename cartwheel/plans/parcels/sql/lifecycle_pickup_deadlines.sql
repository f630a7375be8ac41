SELECT request_id, r.service_class, created_time::DATE + due AS expected_pickup_time
FROM {classed_requests} r
LEFT JOIN {deadline_bands} b
    ON step = 'pickup' AND b.service_class = r.service_class AND created_time::TIME BETWEEN opens AND closes
