SELECT * FROM {{product_filter}} ORDER BY md5('42:' || id), id LIMIT 100
