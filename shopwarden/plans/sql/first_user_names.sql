SELECT user_id, first(user_name ORDER BY order_id) AS first_name FROM order_details GROUP BY user_id
