SELECT order_id, placed.product_id, crawl.id AS catalog_id, crawl.sale_amount AS list_price,
       placed.sale_amount AS paid_price,
       (list_price::DECIMAL(19, 2) - paid_price)::DECIMAL(19, 2) AS discount
FROM {{distinct_orders}} AS placed
LEFT JOIN product_catalog AS crawl
    ON crawl.product_id = placed.product_id AND crawl.ts BETWEEN 0 AND at_ms // 1000
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY crawl.ts DESC, crawl.id DESC) = 1
