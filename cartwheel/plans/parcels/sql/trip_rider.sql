-- The lowest selected rider of each trip.
SELECT trip_id, rider_id, user_name AS rider_name
FROM (SELECT trip_id, min(user_id) AS rider_id FROM trip_riders WHERE is_selected = 1 GROUP BY trip_id)
LEFT JOIN accounts ON user_id = rider_id
