SELECT pickup_city, receiver_city, count(*) AS parcels, quantile_cont(hours, 0.5) AS p50_hours,
       quantile_cont(hours, 0.9) AS p90_hours, quantile_cont(hours, 0.99) AS p99_hours, max(hours) AS max_hours
FROM (SELECT *, epoch(delivered - created_time) / 3600 AS hours FROM {live_requests})
WHERE hours >= 0
GROUP BY pickup_city, receiver_city
