SELECT g.group_id, coalesce(sender.owner_id, g.sender_id) AS merchant_id,
       coalesce(owner.user_name, g.sender_name) AS merchant_name
FROM request_groups g
LEFT JOIN accounts sender ON sender.user_id = g.sender_id
LEFT JOIN accounts owner ON owner.user_id = sender.owner_id
