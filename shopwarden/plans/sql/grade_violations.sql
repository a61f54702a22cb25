SELECT review_id, user_id, order_id, sensitive_words, left(ai_review, 1000) AS review_content,
       {{violation_level}} AS violation_level, p0_count, p1_count, p2_count
FROM {{review_hits}}
WHERE flagged
