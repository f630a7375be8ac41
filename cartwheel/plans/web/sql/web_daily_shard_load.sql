SELECT shard_day, outcome, count(*) AS sessions, coalesce(sum(len(hits)), 0)::BIGINT AS hit_count,
       count(*) FILTER (outcome = 'loaded' AND visit_date < shard_day) AS late_sessions
FROM (
    SELECT *, CASE
        WHEN NOT regexp_full_match(shard_day, '[0-9]{8}') OR try_strptime(shard_day, '%Y%m%d') IS NULL THEN 'bad_shard'
        WHEN visit_day IS NULL THEN 'bad_date'
        ELSE 'loaded'
    END AS outcome
    FROM {flat_sessions}
)
GROUP BY shard_day, outcome
