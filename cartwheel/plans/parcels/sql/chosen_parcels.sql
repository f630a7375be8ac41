-- The request and shipment that stand for each order code in the lifecycle table.
SELECT DISTINCT ON (order_code) *
FROM {newest_pairs}
ORDER BY order_code, last_updated_time DESC, shipment_id DESC NULLS LAST, request_id DESC
