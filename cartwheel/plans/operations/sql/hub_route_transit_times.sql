SELECT segment, from_hub, to_hub, count(*) AS departures, count(*) - count(arrived) AS not_arrived,
       avg(epoch(arrived - created_time) / 3600) AS avg_transit_hours,
       max(epoch(arrived - created_time) / 3600) AS max_transit_hours
FROM (
    SELECT segment, status, created_time,
           lag(if(status = 'handed_over', note, NULL)) OVER way AS from_hub,
           lead(if(status = 'handed_over', note, NULL)) OVER way AS to_hub,
           lead(if(status = 'handed_over', created_time, NULL)) OVER way AS arrived
    FROM {handover_legs} JOIN (SELECT DISTINCT event_id, note FROM tracking_events) USING (event_id)
    WINDOW way AS (PARTITION BY request_id ORDER BY created_time, event_id)
)
WHERE status = 'handing_over'
GROUP BY ALL
