SELECT *, count(DISTINCT change_id) OVER (PARTITION BY shipment_id) AS changes
FROM (FROM main.shipments UNION ALL BY NAME FROM shipment_changes)
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id DESC NULLS LAST) = 1
    AND operation IS DISTINCT FROM 'delete'
