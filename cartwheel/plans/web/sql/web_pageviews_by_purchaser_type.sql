SELECT month,
       sum(pageviews) FILTER (buys) / count(DISTINCT visitor) FILTER (buys) AS avg_pageviews_purchase,
       sum(pageviews) FILTER (browses) / count(DISTINCT visitor) FILTER (browses) AS avg_pageviews_nonpurchase
FROM (SELECT *, transactions >= 1 AS buys, transactions IS NULL AS browses FROM {flat_sessions})
WHERE shard_day BETWEEN '20170601' AND '20170731' AND month IS NOT NULL
GROUP BY month
HAVING bool_or(buys) AND bool_or(browses)
