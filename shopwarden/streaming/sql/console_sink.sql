WITH records AS (
    SELECT if(error IS NULL, 'comment', 'error') AS kind,
           if(error IS NULL, coalesce(comment, ''), payload) AS content
    FROM {{moderated_comments}}
    UNION ALL
    SELECT 'alert', preview FROM {{moderated_comments}} WHERE blocked)
SELECT kind, content, count(*) AS line_count FROM records GROUP BY ALL
