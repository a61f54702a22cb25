WITH lines AS {{stripped_lines}},
pieces AS (
    SELECT unnest(string_split(line, '|')) AS piece FROM lines
    WHERE file_name = 'delimited' AND NOT starts_with(line, '#')),
terms AS (SELECT DISTINCT trim(piece, {{white_space}}) AS term FROM pieces)
SELECT term,
       CASE WHEN bool_or(file_name = 'p0_keywords') THEN 'p0'
            WHEN bool_or(file_name = 'p1_keywords') OR length(term) <= 3 THEN 'p1'
            ELSE 'p2' END AS tier
FROM terms LEFT JOIN lines ON file_name LIKE '%keywords' AND line <> '' AND contains(term, line)
WHERE term <> ''
GROUP BY term
