SELECT order_id, user_id, user_name, product_id, total_amount, product_name, ds
FROM order_details
ORDER BY order_id
LIMIT 20
