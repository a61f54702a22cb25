SELECT id, row_number() OVER (ORDER BY created_time DESC NULLS LAST, id) AS queue_position,
       user_id, violation_level, sensitive_words, p0_count, p1_count, p2_count, created_time
FROM violation_history
WHERE {{is_pending}}
