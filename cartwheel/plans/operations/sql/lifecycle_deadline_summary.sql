-- How far a parcel has come, and for each step how far makes it moot.
WITH parcels AS (
    SELECT *,
           CASE
               WHEN 'Canceled' IN (request_status, shipment_status) OR request_state = 'compensation'
                    OR status_label LIKE '%(FINAL)'
                    OR coalesce(canceled_time, compensation_time, delivered_time, completed_returned_time, returned_time)
                       IS NOT NULL THEN 5
               WHEN coalesce(start_returning_time, return_transfer_start_time, hub_return_in_time, centre_return_in_time)
                    IS NOT NULL THEN 4
               WHEN coalesce(start_delivery_time, delivery_fail_time) IS NOT NULL THEN 3
               WHEN status_code IN ('08', '08b', '08c')
                    OR coalesce(pickup_inbound_time, first_handing_over_time, first_handed_over_time) IS NOT NULL THEN 2
               ELSE 1
           END AS progress
    FROM {parcel_lifecycle_table}
), steps AS (
    SELECT service_class, unnest(['pickup', 'send_transfer', 'delivery', 'redelivery', 'return_transfer']) AS step,
           progress >= unnest([2, 3, 4, 4, 5]) AS is_moot,
           unnest([request_time, picked_up_time, picked_up_time, redelivery_inbound_time, return_transfer_start_time])
               AS began,
           unnest([expected_pickup_time, expected_send_transfer_time, expected_rod_time, expected_delivery_time,
                   expected_return_transfer_time]) AS due,
           unnest([picked_up_time, first_handing_over_time, delivered_time, delivered_time, return_transfer_end_time])
               AS done
    FROM parcels
), outcomes AS (
    SELECT *,
           CASE
               WHEN due IS NULL THEN 'no_deadline'
               WHEN done < began THEN 'out_of_order'
               WHEN done <= due THEN 'on_time'
               WHEN done > due THEN 'late'
               WHEN is_moot THEN 'closed_otherwise'
               WHEN due < DATE '2022-07-01' THEN 'overdue'
               ELSE 'pending'
           END AS outcome
    FROM steps
    WHERE began IS NOT NULL
)
SELECT step, strftime(began, '%Y%m') AS month, service_class, count(*) AS parcels,
       count(*) FILTER (outcome = 'no_deadline') AS no_deadline,
       count(*) FILTER (outcome = 'out_of_order') AS out_of_order,
       count(*) FILTER (outcome = 'closed_otherwise') AS closed_otherwise,
       count(*) FILTER (outcome = 'on_time') AS on_time, count(*) FILTER (outcome = 'late') AS late,
       count(*) FILTER (outcome = 'overdue') AS overdue, count(*) FILTER (outcome = 'pending') AS pending,
       avg(epoch(done - due) / 3600) FILTER (outcome = 'late') AS avg_late_hours
FROM outcomes
GROUP BY 1, 2, 3
