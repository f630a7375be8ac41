WITH source AS {parcel_lifecycle_table}
SELECT source.*, if(p.order_code IS NULL, 'inserted', 'updated') AS merge_action
FROM source LEFT JOIN parcel_report p ON p.order_code = source.order_code
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM parcel_report ANTI JOIN source USING (order_code)
