WITH messages AS (
    SELECT review_id,
           to_json(struct_pack(review_id, order_id, user_id, user_comment := ai_review))::VARCHAR
               AS message
    FROM order_reviews)
SELECT review_id, if(strlen(message) > 4096, 'failed', 'sent') AS outcome, message,
       strlen(message) AS message_bytes
FROM messages
