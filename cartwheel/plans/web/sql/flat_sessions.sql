-- Sessions with their scalar fields at the top level; visit_day and month are null for a malformed date.
SELECT full_visitor_id AS visitor, shard_day, visit_date, visit_start_time AS started, hits,
       traffic_source.source AS source, totals.visits AS visits, totals.pageviews AS pageviews,
       totals.bounces AS bounces, totals.transactions AS transactions,
       totals.total_transaction_revenue AS revenue,
       if(regexp_full_match(visit_date, '[0-9]{8}'), try_strptime(visit_date, '%Y%m%d')::DATE, NULL) AS visit_day,
       strftime(visit_day, '%Y%m') AS month
FROM web_sessions
