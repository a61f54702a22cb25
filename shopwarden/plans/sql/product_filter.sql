SELECT * FROM product_catalog WHERE product_id IS NOT NULL
