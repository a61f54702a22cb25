WITH terms AS (
    SELECT 'p0' AS tier, unnest(['idiot', 'scum']) AS term
    UNION ALL SELECT 'p1', unnest(['loser', 'moron', 'stupid', 'worthless'])
    UNION ALL SELECT 'p2', unnest(['clown', 'disgusting', 'pathetic', 'trash'])),
counted AS (
    SELECT count(*) AS hits, count_if(tier = 'p0') AS p0_count, count_if(tier = 'p1') AS p1_count,
           count_if(tier = 'p2') AS p2_count
    FROM documents JOIN terms ON contains(text, term)
    GROUP BY doc_id)
SELECT {{violation_level}} AS violation_level, count(*) AS reviews, sum(hits)::BIGINT AS term_hits
FROM counted
GROUP BY ALL
