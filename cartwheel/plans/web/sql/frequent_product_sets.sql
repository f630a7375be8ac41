WITH RECURSIVE bought AS (
    SELECT DISTINCT visitor, product_name FROM {purchases}
), everyone AS (
    SELECT count(DISTINCT visitor) AS baskets FROM bought
), holders AS (
    SELECT visitor, [product_name] AS names FROM bought
    UNION ALL
    SELECT visitor, list_append(names, product_name)
    FROM holders JOIN bought USING (visitor)
    WHERE product_name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, product_name) >= greatest(3, (SELECT baskets FROM everyone) / 1000)
)
SELECT array_to_string(names, '|') AS products, len(names)::INT AS set_size, count(*) AS buyers,
       count(*) / (SELECT baskets FROM everyone) AS support
FROM holders
WHERE len(names) >= 2
GROUP BY names
