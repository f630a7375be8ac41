SELECT d.event_id AS departure_event_id, a.event_id AS arrival_event_id, d.request_id, a.note AS hub,
       epoch(a.created_time - d.created_time) / 60 AS transit_minutes
FROM {live_events} d
LEFT JOIN {live_events} a
    ON a.request_id = d.request_id AND a.status = 'handed_over'
    AND a.created_time BETWEEN d.created_time AND d.created_time + INTERVAL 24 HOURS
WHERE d.status = 'handing_over' AND d.request_id IS NOT NULL
