WITH chosen AS (
    SELECT doc, doc -> '$[0].window_start_time' AS time_value, {{json_epoch}} AS millis,
           {{readable_millis}} AS at_ms
    FROM {{json_messages}} WHERE topic = 'windows')
SELECT date_trunc('hour', epoch_ms(at_ms)) AS window_start, count(*) AS messages,
       sum(json_array_length(doc))::BIGINT AS elements
FROM chosen
WHERE at_ms IS NOT NULL
GROUP BY ALL
