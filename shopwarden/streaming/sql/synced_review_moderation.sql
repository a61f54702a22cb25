SELECT id, coalesce(user_id, '') AS user_id, coalesce(order_id, '') AS order_id,
       left(ai_review, 1000) AS sensitive_comment,
       string_agg(term, ',' ORDER BY term) AS sensitive_words, ds::VARCHAR AS ds
FROM enriched_history JOIN {{plain_terms}} ON contains(lower(ai_review), term)
WHERE id > 0 AND greatest(length(user_id), length(order_id), 0) <= 255
GROUP BY ALL
