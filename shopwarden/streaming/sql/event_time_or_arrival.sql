WITH chosen AS (
    SELECT arrived_at, try(json_extract(payload, '$.ts_ms')) AS time_value,
           {{json_epoch}} AS millis, {{readable_millis}} AS at_ms
    FROM keyed_writes)
SELECT date_trunc('hour', epoch_ms(coalesce(at_ms, epoch_us(arrived_at) // 1000))) AS window_start,
       count(*) AS writes, count(*) - count(at_ms) AS from_clock
FROM chosen
GROUP BY ALL
