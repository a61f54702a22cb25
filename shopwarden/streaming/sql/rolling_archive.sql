SELECT translate(payload, chr(10) || chr(13), '  ') AS raw_line, count(*) AS copies
FROM topic_messages
WHERE topic = 'comments' AND payload IS NOT NULL
GROUP BY ALL
