WITH chosen AS (
    SELECT doc -> '$.ts' AS time_value, {{json_epoch}} AS millis, {{readable_millis}} AS at_ms
    FROM {{json_messages}} WHERE topic = 'logs' AND payload IS NOT NULL)
SELECT date_trunc('hour', epoch_ms(coalesce(at_ms, 0))) AS window_start, count(*) AS messages,
       count(*) - count(at_ms) AS defaulted
FROM chosen
GROUP BY ALL
