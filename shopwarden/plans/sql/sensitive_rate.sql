SELECT count(*) AS total_count, count(*) FILTER (has_sensitive_content) AS sensitive_count,
       (floor(1000 * sensitive_count / greatest(total_count, 1) + 0.5) / 10)::DECIMAL(4, 1)
           AS sensitive_percent
FROM enriched_history
