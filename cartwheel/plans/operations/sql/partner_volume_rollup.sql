SELECT CASE grouping(month, partner_id, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'partner' WHEN 3 THEN 'month' ELSE 'total'
       END AS grain,
       month, partner_id, city, count(*) AS requests, count(DISTINCT receiver_phone) AS receivers,
       sum(cod)::DECIMAL(28, 2) AS total_cod, sum(coalesce(value_manifest, value_goods))::DECIMAL(28, 2) AS goods_value
FROM (
    SELECT *, strftime(created_time, '%Y%m') AS month, coalesce(pickup_city, receiver_city) AS city FROM {live_requests}
)
WHERE month IS NOT NULL
GROUP BY ROLLUP (month, partner_id, city)
