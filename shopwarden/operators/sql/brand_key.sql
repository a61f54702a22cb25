CASE WHEN contains(product_name, '丨')
     THEN lower(trim(split_part(product_name, '丨', 1), {{white_space}})) ELSE '' END
