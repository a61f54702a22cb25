SELECT row_key, count(*)::INTEGER AS cell_count, max(seq) AS last_seq
FROM {{live_cells}}
ANTI JOIN violation_history ON user_id = row_key AND violation_level = 'CRITICAL'
GROUP BY row_key
