WITH terms AS (
    SELECT 'delimited' AS file_name, term, tier FROM {{tiered_terms}}
    UNION ALL SELECT 'graded', term, tier FROM {{graded_lines}})
SELECT file_name,
       count(DISTINCT term) FILTER (tier = 'p0') AS p0_count,
       count(DISTINCT term) FILTER (tier = 'p1') AS p1_count,
       count(DISTINCT term) FILTER (tier = 'p2') AS p2_count,
       count(DISTINCT term) AS total_count
FROM (VALUES ('delimited'), ('graded')) AS lists (file_name) LEFT JOIN terms USING (file_name)
GROUP BY file_name
