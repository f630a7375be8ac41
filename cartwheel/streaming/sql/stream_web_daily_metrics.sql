WITH figures AS (
    SELECT visit_day, source, 1 AS sessions, bounces, transactions, revenue FROM {flat_sessions}
    UNION ALL BY NAME
    SELECT visit_day, source, action_type FROM {flat_products} WHERE product_sku IS NOT NULL
)
SELECT visit_day, source, count(sessions) AS sessions, coalesce(sum(bounces), 0)::BIGINT AS bounces,
       coalesce(sum(transactions), 0)::BIGINT AS transactions, coalesce(sum(revenue), 0)::BIGINT AS revenue,
       count(*) FILTER (action_type = '2') AS product_views, count(*) FILTER (action_type = '3') AS carts,
       count(*) FILTER (action_type = '6') AS purchases
FROM figures
WHERE visit_day IS NOT NULL
GROUP BY visit_day, source
