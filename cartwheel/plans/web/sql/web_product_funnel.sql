SELECT *, 100 * purchases / nullif(product_views, 0) AS purchase_rate,
       (rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INT AS revenue_rank
FROM (
    SELECT strftime(started, '%Y%m') AS month, product_name,
           count(*) FILTER (action_type = '2') AS product_views,
           count(*) FILTER (action_type = '3') AS carts,
           count(*) FILTER (action_type = '6') AS purchases,
           coalesce(sum(product_revenue) FILTER (action_type = '6'), 0)::BIGINT AS revenue
    FROM {flat_products}
    WHERE product_name IS NOT NULL AND action_type IN ('2', '3', '6')
    GROUP BY 1, 2
)
