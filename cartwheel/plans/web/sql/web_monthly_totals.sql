SELECT month, sum(visits)::BIGINT AS visits, sum(pageviews)::BIGINT AS pageviews,
       sum(transactions)::BIGINT AS transactions, sum(revenue)::BIGINT AS revenue
FROM {flat_sessions}
WHERE shard_day BETWEEN '20170101' AND '20170331' AND month IS NOT NULL
GROUP BY month
ORDER BY month
