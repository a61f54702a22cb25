WITH chosen AS (
    SELECT NOT json_exists(doc, '$.block_timestamp') AS falls_back,
           if(falls_back, json_extract(doc, '$.timestamp'), json_extract(doc, '$.block_timestamp'))
               AS time_value,
           {{json_epoch}} * 1000 AS millis, {{readable_millis}} AS at_ms
    FROM {{json_messages}} WHERE topic = 'warnings')
SELECT date_trunc('hour', epoch_ms(at_ms)) AS window_start, count(*) AS messages,
       count(*) FILTER (falls_back) AS from_fallback
FROM chosen
WHERE at_ms IS NOT NULL
GROUP BY ALL
