-- The requests that are not deleted, with their service and their first pickup and delivery.
SELECT r.*,
       if(service_type IS NULL OR contains(service_type, '6'), 'Sameday',
          if(contains(service_type, '24'), 'Nextday', NULL)) AS service_class,
       (SELECT min(e.created_time) FROM {live_events} e WHERE e.request_id = r.request_id AND e.status = 'Pickuped')
           AS picked_up,
       (SELECT min(e.created_time) FROM {live_events} e WHERE e.request_id = r.request_id AND e.status = 'Completed')
           AS delivered
FROM shipment_requests r
WHERE data_status IS DISTINCT FROM 2
