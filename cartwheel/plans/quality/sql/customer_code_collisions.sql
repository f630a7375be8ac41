SELECT customer_order_code, order_code AS hidden_order_code, winning_order_code, winning_shipment_id,
       count(*) AS hidden_shipments, parcels_sharing
FROM (
    SELECT *, first_value(order_code) OVER newest AS winning_order_code,
           first_value(shipment_id) OVER newest AS winning_shipment_id,
           count(DISTINCT order_code) OVER (PARTITION BY customer_order_code) AS parcels_sharing
    FROM shipments
    WHERE customer_order_code IS NOT NULL AND order_code IS NOT NULL AND data_status IS DISTINCT FROM 2
    WINDOW newest AS (PARTITION BY customer_order_code ORDER BY created_time DESC NULLS LAST, shipment_id DESC)
)
WHERE order_code <> winning_order_code
GROUP BY ALL
