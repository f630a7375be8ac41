WITH changes AS (
    SELECT *, (lag([status, state]) OVER (PARTITION BY shipment_id ORDER BY created_time, event_id)
               IS DISTINCT FROM [status, state])::INT AS changed
    FROM {live_events}
    WHERE shipment_id IS NOT NULL AND status IS NOT NULL
), numbered AS (
    SELECT *, (sum(changed) OVER (PARTITION BY shipment_id ORDER BY created_time, event_id))::INT AS version
    FROM changes
)
SELECT shipment_id, version, status, state, min(created_time) AS valid_from,
       lead(min(created_time)) OVER (PARTITION BY shipment_id ORDER BY version) AS valid_to, count(*) AS event_count
FROM numbered
GROUP BY shipment_id, version, status, state
