-- Requests with their service class.
SELECT *, CASE
    WHEN service_type IS NULL OR contains(service_type, '6') THEN 'Sameday'
    WHEN contains(service_type, '24') THEN 'Nextday'
    ELSE if(contains(service_type, '2'), 'Express', service_type)
END AS service_class
FROM shipment_requests
