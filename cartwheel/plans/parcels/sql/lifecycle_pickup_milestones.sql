SELECT order_code,
       last(created_time ORDER BY stored) FILTER (status = 'Pickuped') AS picked_up_time,
       last(user_name ORDER BY stored) FILTER (status = 'Pickuped') AS picked_up_rider,
       last(created_time ORDER BY stored) FILTER (status = 'PickupUnsuccessful') AS pickup_unsuccess_time,
       last(reason ORDER BY stored) FILTER (status = 'PickupUnsuccessful') AS pickup_unsuccess_reason,
       last(created_time ORDER BY stored) FILTER (state = 'PickupFailed') AS pickup_failed_time,
       min(created_time) FILTER (state = 'StorageToDelivery') AS pickup_inbound_time,
       first(note ORDER BY created_time, event_id) FILTER (state = 'StorageToDelivery') AS pickup_inbound_note
FROM {parcel_events} LEFT JOIN accounts ON user_id = shipper_id
GROUP BY order_code
