SELECT *, (row_number() OVER (PARTITION BY partner_id, status ORDER BY failures DESC, reason))::INT AS reason_rank,
       failures / sum(failures) OVER (PARTITION BY partner_id, status) AS share
FROM (
    SELECT partner_id, e.status, coalesce(nullif(lower(trim(reason, ' ')), ''), 'unknown') AS reason,
           count(*) AS failures
    FROM {live_events} e JOIN {live_requests} USING (request_id)
    WHERE e.status IN ('PickupUnsuccessful', 'SendUnsuccessful')
    GROUP BY 1, 2, 3
)
QUALIFY reason_rank <= 3
