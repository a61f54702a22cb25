SELECT ds::DATE AS day, count(DISTINCT order_id) AS orders,
       count(*) - count(DISTINCT order_id) AS extra_copies,
       count(DISTINCT order_id) FILTER (gap IS NULL) AS missing_amounts,
       count(DISTINCT order_id) FILTER (gap <> 0) AS wrong_totals,
       count(DISTINCT order_id) FILTER (NOT has_product) AS unknown_products,
       count(DISTINCT order_id) FILTER (NOT has_user) AS unknown_users
FROM (SELECT order_id, ds, sale_num * sale_amount::DECIMAL(28, 2) - total_amount AS gap,
             EXISTS (FROM product_catalog WHERE product_id = line.product_id) AS has_product,
             EXISTS (FROM user_profiles WHERE user_id = line.user_id) AS has_user
      FROM order_details AS line)
GROUP BY day
