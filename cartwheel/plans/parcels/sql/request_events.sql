-- Each event once, with what the other events of its request say about it.
SELECT e.*,
       if(request_id IS NULL, NULL, lead(created_time) OVER (PARTITION BY request_id ORDER BY created_time, event_id))
           AS next_created_time,
       (SELECT min(c.created_time) FROM tracking_events c
        WHERE c.request_id = e.request_id AND c.state = 'ConfirmReturned' AND c.created_time <= e.created_time)
           AS return_confirmed_time,
       EXISTS (FROM tracking_events f
               WHERE f.request_id = e.request_id AND f.status = 'SendUnsuccessful' AND f.created_time <= e.created_time)
           AS after_failure,
       if(status = 'handed_over' AND note IS NOT NULL, if(contains(note, 'SC'), 'centre', 'local'), NULL) AS hub_kind
FROM (SELECT DISTINCT * FROM tracking_events) e
