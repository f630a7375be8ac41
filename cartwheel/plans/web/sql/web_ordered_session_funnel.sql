SELECT source, count(*) AS sessions, count(*) FILTER (trail LIKE '%2%') AS viewed,
       count(*) FILTER (trail LIKE '%2%3%') AS carted, count(*) FILTER (trail LIKE '%2%3%6%') AS purchased
FROM (
    SELECT source, [hit.ecommerce_action.action_type FOR hit IN hits] AS actions,
           array_to_string([step FOR step IN actions IF step IN ('2', '3', '6')], '') AS trail
    FROM {flat_sessions}
)
GROUP BY source
