WITH one_run AS {parcel_lifecycle_upsert}
SELECT * EXCLUDE (merge_action) FROM one_run
UNION ALL
SELECT * EXCLUDE (merge_action) FROM one_run WHERE order_code IS NULL AND merge_action = 'inserted'
