SELECT id, order_id AS orderId, user_id AS userId, total_amount::VARCHAR::DOUBLE AS totalAmount,
       ai_review AS reviewText, has_sensitive_content AS hasSensitiveContent, ds::VARCHAR AS ds,
       created_time AS createdTime, NULL::VARCHAR AS couponCode
FROM enriched_history
