SELECT *, count(DISTINCT change_id) OVER (PARTITION BY request_id) AS changes
FROM (FROM main.shipment_requests UNION ALL BY NAME FROM request_changes)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
