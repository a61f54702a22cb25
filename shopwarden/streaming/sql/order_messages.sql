WITH texts AS (
    SELECT * REPLACE (
        total_amount::VARCHAR AS total_amount, ds::VARCHAR AS ds,
        has_sensitive_content::INTEGER::VARCHAR AS has_sensitive_content,
        violation_handled::INTEGER::VARCHAR AS violation_handled,
        created_time::TIMESTAMP::VARCHAR || if(epoch_us(created_time) % 1000000 = 0, '.0', '')
            AS created_time)
    FROM enriched_history WHERE id > 0)
SELECT id::VARCHAR AS key, to_json(texts)::VARCHAR AS payload FROM texts
