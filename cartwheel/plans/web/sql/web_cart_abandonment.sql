WITH actions AS (
    SELECT DISTINCT visitor, started, product_sku, action_type FROM {flat_products} WHERE product_sku IS NOT NULL
), carts AS (
    SELECT cart.product_sku, cart.visitor, cart.started, min(bought.started) AS ordered
    FROM actions cart
    LEFT JOIN actions bought
        ON bought.action_type = '6' AND bought.visitor = cart.visitor AND bought.product_sku = cart.product_sku
        AND bought.started BETWEEN cart.started AND cart.started + INTERVAL 168 HOURS
    WHERE cart.action_type = '3'
    GROUP BY ALL
)
SELECT product_sku, count(*) AS carts, count(*) FILTER (ordered = started) AS bought,
       count(*) FILTER (ordered > started) AS recovered, count(*) FILTER (ordered IS NULL) AS abandoned,
       abandoned / count(*) AS abandonment_rate
FROM carts
GROUP BY product_sku
