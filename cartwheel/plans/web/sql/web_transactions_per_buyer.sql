SELECT month, avg(transactions) AS avg_transactions_per_user
FROM (
    SELECT month, visitor, sum(transactions) AS transactions
    FROM {flat_sessions}
    WHERE shard_day BETWEEN '20170701' AND '20170731' AND month IS NOT NULL AND transactions >= 1
    GROUP BY month, visitor
)
GROUP BY month
