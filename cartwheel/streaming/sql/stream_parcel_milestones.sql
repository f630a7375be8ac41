SELECT order_code, picked_up_time, second_attempt_time, delivery_fail_reason, delivered_time, updated_status
FROM {lifecycle_pickup_milestones} JOIN {lifecycle_delivery_milestones} USING (order_code)
