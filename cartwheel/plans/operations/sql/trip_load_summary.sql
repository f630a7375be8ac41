WITH legs AS (
    FROM shipments WHERE data_status IS DISTINCT FROM 2 AND trip_id IS NOT NULL
), goods AS (
    SELECT trip_id, request_id, weight, cod, bool_or(legs.status = 'Completed') AS completed
    FROM legs JOIN {live_requests} USING (request_id)
    GROUP BY ALL
)
SELECT trip_id, count(*) AS shipment_count, count(*) FILTER (status = 'Completed') AS completed_count,
       (SELECT coalesce(sum(weight), 0) FROM goods g WHERE g.trip_id = legs.trip_id)::DECIMAL(28, 2) AS total_weight,
       (SELECT coalesce(sum(cod), 0) FROM goods g WHERE g.trip_id = legs.trip_id AND completed)::DECIMAL(28, 2)
           AS collected_cod,
       (SELECT count(DISTINCT user_id) FROM trip_riders t WHERE t.trip_id = legs.trip_id AND is_selected = 1)
           AS selected_riders,
       (SELECT min(user_id) FROM trip_riders t WHERE t.trip_id = legs.trip_id AND is_selected = 1) AS rider_id
FROM legs
GROUP BY trip_id
