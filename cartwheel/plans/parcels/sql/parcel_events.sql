-- Each event once, with its parcel and its place in the parcel's order of storing.
SELECT e.*, s.order_code, s.shipment_type,
       row_number() OVER (PARTITION BY s.order_code ORDER BY e.modified_time NULLS FIRST, e.event_id) AS stored
FROM (SELECT DISTINCT * FROM tracking_events) e
JOIN shipments s USING (shipment_id)
WHERE s.order_code IS NOT NULL
