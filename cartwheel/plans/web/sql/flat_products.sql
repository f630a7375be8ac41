-- One row per element of each hit's product list.
WITH hits AS (
    SELECT * EXCLUDE (hits), unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_number FROM {flat_sessions}
), entries AS (
    SELECT * EXCLUDE (hit), hit.ecommerce_action.action_type AS action_type,
           unnest(hit.product) AS entry, generate_subscripts(hit.product, 1) AS product_number
    FROM hits
)
SELECT * EXCLUDE (entry), entry.* FROM entries
