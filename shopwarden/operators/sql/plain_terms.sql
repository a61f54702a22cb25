SELECT DISTINCT lower(line) AS term FROM {{stripped_lines}}
WHERE file_name = 'plain' AND length(line) >= 2
