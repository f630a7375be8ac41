-- The product entries that were paid for and have a name.
SELECT * FROM {flat_products} WHERE product_revenue IS NOT NULL AND product_name IS NOT NULL
