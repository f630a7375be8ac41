SELECT month, sum(revenue) / nullif(count(visits), 0) AS avg_revenue_per_visit
FROM {flat_sessions}
WHERE shard_day BETWEEN '20170701' AND '20170731' AND month IS NOT NULL AND transactions >= 1
GROUP BY month
