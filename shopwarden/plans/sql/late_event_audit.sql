WITH lags AS (
    SELECT arrived_at::DATE AS arrival_day,
           max(at_ms) OVER (ORDER BY arrived_at, msg_id) - at_ms AS lag_ms
    FROM {{log_messages}})
SELECT arrival_day, allowance_seconds, count(*) AS messages,
       count(*) FILTER (lag_ms > allowance_seconds * 1000) AS late_messages,
       max(lag_ms) AS max_lag_ms
FROM (SELECT *, unnest([5, 60, 600, 3600, 259200]) AS allowance_seconds FROM lags)
GROUP BY arrival_day, allowance_seconds
