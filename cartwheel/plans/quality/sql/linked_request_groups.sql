WITH RECURSIVE live AS (
    FROM shipment_requests WHERE data_status IS DISTINCT FROM 2
), codes AS (
    SELECT request_id, unnest([1, 2]) AS kind, unnest([order_code, customer_order_code]) AS code FROM live
), neighbours AS (
    SELECT a.request_id AS here, b.request_id AS there
    FROM codes a JOIN codes b USING (kind, code)
    WHERE code NOT IN ('', 'N/A')
), reach AS (
    SELECT request_id, request_id AS member FROM live
    UNION
    SELECT request_id, there FROM reach JOIN neighbours ON here = member
)
SELECT request_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY request_id
