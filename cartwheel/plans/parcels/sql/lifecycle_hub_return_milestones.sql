WITH last_arrivals AS (
    SELECT DISTINCT ON (request_id, hub_kind) request_id, hub_kind, created_time, next_created_time
    FROM {request_events}
    WHERE return_confirmed_time IS NOT NULL AND (hub_kind = 'local' OR hub_kind = 'centre' AND after_failure)
    ORDER BY request_id, hub_kind, created_time DESC, event_id DESC
)
SELECT r.request_id, hub.created_time AS hub_return_in_time, hub.next_created_time AS hub_return_out_time,
       centre.created_time AS centre_return_in_time, centre.next_created_time AS centre_return_out_time
FROM shipment_requests r
LEFT JOIN last_arrivals hub ON hub.request_id = r.request_id AND hub.hub_kind = 'local'
LEFT JOIN last_arrivals centre ON centre.request_id = r.request_id AND centre.hub_kind = 'centre'
