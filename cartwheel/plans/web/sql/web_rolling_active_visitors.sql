WITH visits AS (
    SELECT DISTINCT visitor, started::DATE AS seen, transactions >= 1 AS bought FROM {flat_sessions}
)
SELECT day, count(DISTINCT visitor) FILTER (seen = day) AS visitors_1d,
       count(DISTINCT visitor) FILTER (seen > day - 7) AS visitors_7d,
       count(DISTINCT visitor) AS visitors_28d, count(DISTINCT visitor) FILTER (bought) AS buyers_28d
FROM (SELECT DISTINCT seen AS day FROM visits)
JOIN visits ON seen BETWEEN day - 27 AND day
GROUP BY day
