WITH products AS (
    FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ts DESC NULLS LAST, id DESC) = 1)
SELECT order_id, coalesce(buyer.user_id, 'default_user') AS user_id,
       if(buyer.user_id IS NULL, '匿名用户', uname) AS user_name,
       if(buyer.user_id IS NULL, '00000000000', phone_num) AS phone_number,
       if(buyer.user_id IS NULL, '未知地址', address) AS shipping_address,
       product_id, product_desc AS product_name, products.material,
       if(len(color_list) > 0, color, '/') AS color, if(len(size_list) > 0, size, '均码') AS size,
       sale_num, products.sale_amount,
       (sale_num * products.sale_amount::DECIMAL(28, 2))::DECIMAL(29, 2) AS total_amount
FROM {{distinct_orders}} AS line
JOIN products USING (product_id)
LEFT JOIN user_profiles AS buyer ON buyer.user_id = line.user_id
