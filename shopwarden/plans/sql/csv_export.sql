SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (SELECT * EXCLUDE (id, violation_handled, created_time)
               REPLACE (has_sensitive_content::INTEGER AS has_sensitive_content)
      FROM enriched_history)
