SELECT product_name, sum(product_quantity)::BIGINT AS quantity
FROM (
    SELECT *, product_name = 'Harbor Fleece Hoodie' AS featured
    FROM {purchases}
    WHERE shard_day BETWEEN '20170701' AND '20170731'
    QUALIFY bool_or(featured) OVER (PARTITION BY visitor)
)
WHERE NOT featured
GROUP BY product_name
ORDER BY quantity DESC NULLS LAST
