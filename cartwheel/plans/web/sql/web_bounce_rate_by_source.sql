SELECT source, sum(visits)::BIGINT AS total_visits, sum(bounces)::BIGINT AS total_bounces,
       100 * total_bounces / nullif(total_visits, 0) AS bounce_rate
FROM {flat_sessions}
WHERE shard_day BETWEEN '20170701' AND '20170731'
GROUP BY source
ORDER BY total_visits DESC NULLS LAST
