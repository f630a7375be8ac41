WITH parcels AS (
    SELECT receiver_city, created_time::DATE AS opens,
           (SELECT min(greatest(e.created_time, r.created_time))::DATE FROM {live_events} e
            WHERE e.request_id = r.request_id AND e.status IN ('Completed', 'Canceled', 'Returning')) AS closes
    FROM {live_requests} r
    WHERE created_time >= DATE '2022-01-01' AND created_time < DATE '2022-07-01'
)
SELECT receiver_city, day, count(*) FILTER (opens = day) AS opened, count(*) FILTER (closes = day) AS closed,
       count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS open_at_end
FROM (SELECT *, unnest(range(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 DAY))::DATE AS day FROM parcels)
GROUP BY receiver_city, day
