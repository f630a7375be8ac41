WITH source AS (SELECT * EXCLUDE (shipment_id) FROM {chosen_parcels})
SELECT source.*, 'updated' AS merge_action FROM source JOIN parcel_report USING (order_code)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN parcel_report USING (order_code)
UNION ALL
SELECT *, 'kept' FROM parcel_report ANTI JOIN source USING (order_code)
