SELECT coalesce(owner_id, sender_id) AS merchant_id, count(*) AS parcels, sum(cod)::DECIMAL(28, 2) AS collected_cod,
       sum(if(paid, cod, 0))::DECIMAL(28, 2) AS paid_cod, sum(if(paid, 0, cod))::DECIMAL(28, 2) AS outstanding_cod,
       sum(if(NOT paid AND delivered < DATE '2022-06-24', cod, 0))::DECIMAL(28, 2) AS overdue_cod
FROM (
    SELECT *, EXISTS (
        FROM {live_events} e
        WHERE e.request_id = r.request_id AND e.status = 'Completed' AND e.state = 'IsPaidCODToCustomer'
    ) AS paid
    FROM {live_requests} r
)
JOIN request_groups g USING (group_id)
LEFT JOIN accounts ON user_id = sender_id
WHERE cod > 0 AND delivered IS NOT NULL AND g.data_status IS DISTINCT FROM 2
GROUP BY 1
