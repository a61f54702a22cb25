WITH checked AS (
    SELECT order_id,
           CASE WHEN length(order_id) > 255 THEN 'order_id'
                WHEN length(user_id) > 255 THEN 'user_id'
                WHEN length(user_name) > 255 THEN 'user_name'
                WHEN length(product_id) > 255 THEN 'product_id'
                WHEN length(product_name) > 500 THEN 'product_name' END AS refused_column
    FROM order_details)
SELECT order_id, count(*) - count(refused_column) AS inserted, count(refused_column) AS skipped,
       refused_column
FROM checked
GROUP BY order_id, refused_column
