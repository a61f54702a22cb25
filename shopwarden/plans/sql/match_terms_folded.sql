SELECT review_id, count(term) > 0 AS flagged,
       coalesce(string_agg(term, ',' ORDER BY term), '') AS sensitive_words
FROM (SELECT review_id, lower(ai_review) AS text FROM order_reviews)
LEFT JOIN {{plain_terms}} ON contains(text, term)
GROUP BY review_id
