WITH latest AS (
    SELECT order_id, last(ai_review ORDER BY review_id) AS review FROM order_reviews
    GROUP BY order_id),
found AS (
    SELECT order_id, string_agg(term, ',' ORDER BY list_position) AS terms,
           count_if(tier = 'p0') AS p0_count, count_if(tier = 'p1') AS p1_count,
           count_if(tier = 'p2') AS p2_count
    FROM latest JOIN {{graded_terms}} ON contains(review, term)
    GROUP BY order_id)
SELECT order_id, user_id, left(coalesce(first_name, ''), 200) AS user_name, total_amount, product_id,
       left(product_name, 500) AS product_name, left(brand, 100) AS brand,
       left(english_name, 200) AS english_name, left(chinese_name, 300) AS chinese_name,
       left(review, 1000) AS ai_review, terms IS NOT NULL AS has_sensitive_content,
       left(coalesce(terms, ''), 500) AS sensitive_words, {{violation_level}} AS violation_level, ds
FROM order_details
JOIN {{split_titles_lenient}} USING (order_id)
LEFT JOIN latest USING (order_id)
LEFT JOIN found USING (order_id)
LEFT JOIN {{first_user_names}} USING (user_id)
WHERE greatest(length(order_id), length(user_id), length(product_id)) <= 255
