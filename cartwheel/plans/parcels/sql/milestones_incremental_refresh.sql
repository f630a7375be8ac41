SELECT request_id, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (status = 'SendUnsuccessful') AS failed_attempts,
       min(created_time) FILTER (status = 'Pickuped') AS picked_up_time,
       min(created_time) FILTER (status = 'Completed') AS delivered_time,
       last(status ORDER BY created_time, event_id) AS latest_status,
       max(if(modified_time < DATE '2022-04-01', 1, if(modified_time < DATE '2022-06-01', 2, 3))) AS last_run
FROM tracking_events
WHERE request_id IS NOT NULL AND data_status IS DISTINCT FROM 2
GROUP BY request_id
