WITH sessions AS (
    SELECT visitor, started, source, transactions, revenue FROM {flat_sessions}
), conversions AS (
    SELECT revenue, source AS own,
           (SELECT s.source FROM sessions s WHERE s.visitor = p.visitor
            ORDER BY s.started, s.source NULLS LAST LIMIT 1) AS first_touch,
           (SELECT s.source FROM sessions s
            WHERE s.visitor = p.visitor AND s.source <> '(direct)'
              AND s.started BETWEEN p.started - INTERVAL 30 DAYS AND p.started
            ORDER BY s.started DESC, s.source LIMIT 1) AS referral
    FROM sessions p
    WHERE transactions >= 1
)
SELECT model, source, count(*) AS conversions, coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM (
    SELECT unnest(['own_session', 'first_touch', 'last_non_direct']) AS model,
           unnest([own, first_touch, coalesce(referral, own)]) AS source, revenue
    FROM conversions
)
GROUP BY model, source
