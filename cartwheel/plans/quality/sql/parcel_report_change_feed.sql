WITH source AS (
    FROM shipment_requests
    WHERE order_code IS NOT NULL AND data_status IS DISTINCT FROM 2
    QUALIFY request_id = max(request_id) OVER (PARTITION BY order_code)
)
SELECT order_code, 'new' AS change_kind, NULL AS changed_columns FROM source ANTI JOIN parcel_report USING (order_code)
UNION
SELECT order_code, 'gone', NULL FROM parcel_report ANTI JOIN source USING (order_code) WHERE order_code IS NOT NULL
UNION
SELECT order_code, 'changed', concat_ws(',',
    min('cod') FILTER (s.cod IS DISTINCT FROM p.cod),
    min('partner_id') FILTER (s.partner_id IS DISTINCT FROM p.partner_id),
    min('receiver_city') FILTER (s.receiver_city IS DISTINCT FROM p.receiver_city),
    min('request_id') FILTER (s.request_id IS DISTINCT FROM p.request_id),
    min('request_state') FILTER (s.state IS DISTINCT FROM p.request_state),
    min('request_status') FILTER (s.status IS DISTINCT FROM p.request_status),
    min('weight') FILTER (s.weight IS DISTINCT FROM p.weight)
) AS differing
FROM source s JOIN parcel_report p USING (order_code)
GROUP BY order_code
HAVING differing <> ''
