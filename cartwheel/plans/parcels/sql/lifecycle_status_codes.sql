SELECT request_id, shipment_id, status_code, status_label FROM {parcel_status_labels} WHERE rule_table = 'lifecycle'
