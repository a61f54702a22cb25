SELECT line_id,
       trim(split_part(line, ',', 1), {{white_space}}) AS term,
       trim(substr(line, strpos(line, ',') + 1), {{white_space}}) AS label,
       CASE label WHEN 'P0' THEN 'p0' WHEN 'P1' THEN 'p1' ELSE 'p2' END AS tier
FROM {{stripped_lines}}
WHERE file_name = 'graded' AND contains(line, ',') AND term <> ''
