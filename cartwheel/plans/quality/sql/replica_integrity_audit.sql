WITH refs (link, value, known) AS (
    SELECT 'shipment_requests.group_id', group_id, group_id IN (SELECT group_id FROM request_groups)
    FROM shipment_requests
    UNION ALL
    SELECT 'shipment_requests.store_id', store_id, store_id IN (SELECT store_id FROM partner_stores)
    FROM shipment_requests
    UNION ALL
    SELECT 'shipments.request_id', request_id, request_id IN (SELECT request_id FROM shipment_requests) FROM shipments
    UNION ALL
    SELECT 'tracking_events.request_id', request_id, request_id IN (SELECT request_id FROM shipment_requests)
    FROM tracking_events
    UNION ALL
    SELECT 'tracking_events.shipment_id', shipment_id, shipment_id IN (SELECT shipment_id FROM shipments)
    FROM tracking_events
    UNION ALL
    SELECT 'tracking_events.shipper_id', shipper_id, shipper_id IN (SELECT user_id FROM accounts) FROM tracking_events
    UNION ALL
    SELECT 'trip_riders.user_id', user_id, user_id IN (SELECT user_id FROM accounts) FROM trip_riders
    UNION ALL
    SELECT 'request_groups.sender_id', sender_id, sender_id IN (SELECT user_id FROM accounts) FROM request_groups
    UNION ALL
    SELECT 'accounts.owner_id', owner_id, owner_id IN (SELECT user_id FROM accounts) FROM accounts
), links AS (
    SELECT unnest([
        'shipment_requests.group_id', 'shipment_requests.store_id', 'shipments.request_id',
        'tracking_events.request_id', 'tracking_events.shipment_id', 'tracking_events.shipper_id',
        'trip_riders.user_id', 'request_groups.sender_id', 'accounts.owner_id'
    ]) AS link
)
SELECT links.link, count(refs.link) AS child_rows, count(refs.link) - count(value) AS null_rows,
       count(value) FILTER (NOT known) AS dangling_rows, count(DISTINCT value) FILTER (NOT known) AS dangling_values
FROM links LEFT JOIN refs ON refs.link = links.link
GROUP BY links.link
