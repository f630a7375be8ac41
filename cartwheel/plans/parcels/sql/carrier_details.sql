-- What a request and shipment show about their outside carrier, if they turn out to have one.
SELECT r.request_id, s.shipment_id, r.order_code, rider_name,
       struct_pack(
           is_3pl := 1,
           carrier := if(rider_name ILIKE '%ghn%', 'GHN', if(rider_name ILIKE '%ninjavan%', 'NJV', rider_name)),
           carrier_pickup_city := city,
           carrier_delivery_city := receiver_city
       ) AS details
FROM shipment_requests r
LEFT JOIN shipments s USING (request_id)
LEFT JOIN {trip_rider} USING (trip_id)
LEFT JOIN partner_stores USING (store_id)
