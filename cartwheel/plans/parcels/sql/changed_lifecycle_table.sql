WITH shipment_requests AS MATERIALIZED {changed_requests}, shipments AS MATERIALIZED {changed_shipments}
FROM {parcel_lifecycle_table}
