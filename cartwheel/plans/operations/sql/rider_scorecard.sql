SELECT *, deliveries / nullif(deliveries + failures, 0) AS success_rate,
       (rank() OVER (PARTITION BY month ORDER BY deliveries DESC))::INT AS month_rank
FROM (
    SELECT shipper_id, strftime(created_time, '%Y%m') AS month, user_name AS rider_name,
           count(DISTINCT shipment_id) FILTER (status = 'Pickuped') AS pickups,
           count(DISTINCT shipment_id) FILTER (status = 'Completed') AS deliveries,
           count(DISTINCT shipment_id) FILTER (status = 'SendUnsuccessful') AS failures,
           count(DISTINCT created_time::DATE) AS active_days
    FROM {live_events} LEFT JOIN accounts ON user_id = shipper_id
    WHERE shipper_id IS NOT NULL AND state IS NULL AND status IN ('Pickuped', 'Completed', 'SendUnsuccessful')
    GROUP BY ALL
)
