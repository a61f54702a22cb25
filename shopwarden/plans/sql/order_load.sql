SELECT * REPLACE (
    left(product_link, 255) AS product_link, coalesce(item_id, '') AS item_id,
    coalesce(material, '') AS material, left(product_name, 255) AS product_name,
    if(is_online_sales, 1, 0) AS is_online_sales, left(shipping_address, 255) AS shipping_address,
    left(coalesce(array_to_string(recommendations_product_ids, ','), ''), 1000)
        AS recommendations_product_ids,
    trunc(ts)::BIGINT AS ts)
FROM order_details
WHERE sale_num IS NOT NULL AND sale_amount IS NOT NULL AND total_amount IS NOT NULL
