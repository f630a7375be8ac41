SELECT time_type, if(time_type = 'WEEK', strftime(visit_day, '%Y%W'), month) AS period, source,
       sum(revenue)::BIGINT AS revenue
FROM (SELECT *, unnest(['WEEK', 'MONTH']) AS time_type FROM {flat_sessions})
WHERE shard_day BETWEEN '20170601' AND '20170630' AND month IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST
