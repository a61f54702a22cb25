WITH titles AS (
    SELECT DISTINCT order_id, trim(coalesce(product_name, ''), {{white_space}}) AS title
    FROM order_details),
pieces AS (
    SELECT order_id, strpos(title, '丨') AS mark,
           if(mark > 0, split_part(title, '丨', 1), '') AS before_mark,
           trim(substr(title, mark + 1), {{white_space}}) AS rest,
           if(mark > 0, regexp_extract(rest, '(?s)[\x{4e00}-\x{9fa5}].*'),
                        regexp_extract(rest, '(?s)[\x{4e00}-\x{9fff}].*')) AS tail,
           if(mark > 0 AND contains(tail, chr(10)), '', tail) AS chinese_name
    FROM titles)
SELECT order_id, trim(before_mark, {{white_space}}) AS brand,
       trim(left(rest, length(rest) - length(chinese_name)), {{white_space}}) AS english_name,
       chinese_name
FROM pieces
