SELECT CASE WHEN json_type(raw.doc) = 'OBJECT' AND (raw.doc ->> '$.ts') IS NULL THEN '19700101'
            ELSE coalesce(strftime(timed.day, '%Y%m%d'), 'error_bucket') END AS day,
       translate(raw.payload, chr(10) || chr(13), '  ') AS raw_line
FROM {{json_messages}} AS raw LEFT JOIN {{log_messages}} AS timed USING (msg_id)
WHERE raw.topic = 'logs' AND raw.payload IS NOT NULL
