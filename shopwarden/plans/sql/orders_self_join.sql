SELECT one.order_id, other.user_name, one.user_id, count(*) AS joined_rows
FROM order_details AS one LEFT JOIN order_details AS other ON one.user_id = other.user_id
GROUP BY ALL
