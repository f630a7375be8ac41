WITH reports (report, first_shard, last_shard, rows_written) AS (
    SELECT 'web_monthly_totals', '20170101', '20170331', count(*) FROM {web_monthly_totals}
    UNION ALL
    SELECT 'web_bounce_rate_by_source', '20170701', '20170731', count(*) FROM {web_bounce_rate_by_source}
    UNION ALL
    SELECT 'web_revenue_by_week_and_month', '20170601', '20170630', count(*) FROM {web_revenue_by_week_and_month}
    UNION ALL
    SELECT 'web_pageviews_by_purchaser_type', '20170601', '20170731', count(*) FROM {web_pageviews_by_purchaser_type}
    UNION ALL
    SELECT 'web_transactions_per_buyer', '20170701', '20170731', count(*) FROM {web_transactions_per_buyer}
    UNION ALL
    SELECT 'web_revenue_per_session', '20170701', '20170731', count(*) FROM {web_revenue_per_session}
    UNION ALL
    SELECT 'web_co_purchased_products', '20170701', '20170731', count(*) FROM {web_co_purchased_products}
    UNION ALL
    SELECT 'web_funnel_rates', '20170101', '20170331', count(*) FROM {web_funnel_rates}
)
SELECT report, first_shard, last_shard,
       (SELECT count(*) FROM web_sessions WHERE shard_day BETWEEN first_shard AND last_shard) AS sessions_in_range,
       rows_written
FROM reports
