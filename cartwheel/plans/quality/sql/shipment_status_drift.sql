WITH latest AS (
    SELECT DISTINCT ON (shipment_id) *
    FROM tracking_events
    WHERE data_status IS DISTINCT FROM 2 AND status NOT IN ('handing_over', 'handed_over')
    ORDER BY shipment_id, event_id DESC
)
SELECT s.shipment_id,
       CASE
           WHEN e.event_id IS NULL THEN 'no_events'
           WHEN e.status IS DISTINCT FROM s.status THEN 'status_differs'
           WHEN e.state IS DISTINCT FROM s.state THEN 'state_differs'
       END AS finding,
       s.status AS stored_status, s.state AS stored_state, e.event_id, e.status AS log_status, e.state AS log_state
FROM shipments s LEFT JOIN latest e USING (shipment_id)
WHERE s.data_status IS DISTINCT FROM 2 AND finding IS NOT NULL
