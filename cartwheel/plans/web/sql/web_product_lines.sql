SELECT visitor AS full_visitor_id, shard_day, started AS visit_start_time, source,
       hit_number::INT AS hit_number, product_number::INT AS product_number, action_type,
       product_sku, product_name, product_revenue, product_quantity
FROM {flat_products}
