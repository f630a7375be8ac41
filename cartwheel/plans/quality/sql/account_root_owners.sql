WITH RECURSIVE owned AS (
    SELECT user_id, user_id AS root_id, user_name AS root_name, 0 AS depth
    FROM accounts a
    WHERE NOT EXISTS (FROM accounts o WHERE o.user_id = a.owner_id)
    UNION ALL
    SELECT a.user_id, root_id, root_name, depth + 1 FROM accounts a JOIN owned ON owned.user_id = a.owner_id
)
SELECT user_id, root_id, root_name, depth, root_id IS NULL AS in_ring FROM accounts LEFT JOIN owned USING (user_id)
