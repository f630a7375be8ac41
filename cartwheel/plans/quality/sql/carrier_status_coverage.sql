SELECT * EXCLUDE (has_null),
       CASE WHEN names = 0 THEN 'unnamed' WHEN names > 1 OR has_null THEN 'ambiguous' ELSE 'named' END AS finding
FROM (
    SELECT status AS raw_status, count(DISTINCT event_id) AS event_count, max(created_time) AS last_seen_time,
           count(DISTINCT carrier_status) AS names, bool_or(m.raw_status IS NOT NULL AND carrier_status IS NULL) AS has_null
    FROM tracking_events LEFT JOIN carrier_status_map m ON m.raw_status = status
    WHERE is_3pl = 1 AND status IS NOT NULL
    GROUP BY status
)
