SELECT msg_id, 'SENSITIVE_COMMENT' AS alert_type, order_id, user_id, sensitive_words,
       preview AS comment_preview, epoch_us(arrived_at) // 1000 AS alert_timestamp,
       'HIGH' AS severity
FROM {{moderated_comments}}
WHERE blocked
