SELECT if(name ILIKE '%ghn%', 'GHN', if(name ILIKE '%ninjavan%', 'NJV', name)) AS carrier,
       strftime(began, '%Y%m') AS month, count(*) AS shipment_count, count(completed) AS delivered,
       count(*) FILTER (came_back AND completed IS NULL) AS returned,
       avg(epoch(completed - began) / 3600) AS avg_delivery_hours
FROM (
    SELECT first(user_name ORDER BY created_time, event_id) AS name, min(created_time) AS began,
           min(created_time) FILTER (status = 'Completed') AS completed, bool_or(status = 'Returned') AS came_back
    FROM {live_events} LEFT JOIN accounts ON user_id = shipper_id
    WHERE is_3pl = 1 AND shipment_id IS NOT NULL
    GROUP BY shipment_id
)
GROUP BY 1, 2
