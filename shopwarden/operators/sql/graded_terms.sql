SELECT term, arg_max(tier, line_id) AS tier, arg_max(label, line_id) AS label,
       row_number() OVER (ORDER BY min(line_id))::INTEGER AS list_position
FROM {{graded_lines}}
GROUP BY term
