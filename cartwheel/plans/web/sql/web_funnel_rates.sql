SELECT month,
       count(product_sku) FILTER (action_type = '2') AS num_product_view,
       count(product_sku) FILTER (action_type = '3') AS num_addtocart,
       count(product_sku) FILTER (action_type = '6') AS num_purchase,
       floor(10000 * num_addtocart / nullif(num_product_view, 0) + 0.5) / 100 AS add_to_cart_rate,
       floor(10000 * num_purchase / nullif(num_product_view, 0) + 0.5) / 100 AS purchase_rate
FROM {flat_products}
WHERE shard_day BETWEEN '20170101' AND '20170331' AND month IS NOT NULL AND action_type IN ('2', '3', '6')
GROUP BY month
HAVING count(DISTINCT action_type) = 3
ORDER BY month
