SELECT request_id, expected_pickup_time AS deadline, picked_up AS picked_up_time,
       if(picked_up IS NULL, 'missing', 'late') AS alert
FROM {live_requests} JOIN {lifecycle_pickup_deadlines} USING (request_id)
WHERE deadline < (SELECT max(created_time) FROM {live_events}) AND (picked_up IS NULL OR picked_up > deadline)
