WITH bought AS (
    SELECT visitor, product_name, coalesce(sum(product_quantity), 0) AS quantity,
           count(*) OVER (PARTITION BY product_name) AS buyers
    FROM {purchases}
    GROUP BY visitor, product_name
)
SELECT a.product_name, b.product_name AS other_product,
       (row_number() OVER (PARTITION BY a.product_name ORDER BY count(*) DESC, b.product_name))::INT AS pair_rank,
       count(*) AS shared_buyers, sum(b.quantity)::BIGINT AS other_quantity,
       count(*) * (SELECT count(DISTINCT visitor) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a
JOIN bought b ON a.visitor = b.visitor AND a.product_name <> b.product_name
GROUP BY a.product_name, b.product_name, a.buyers, b.buyers
QUALIFY pair_rank <= 5
