WITH pauses AS (
    SELECT *, at_ms - lag(at_ms) OVER (PARTITION BY user_id ORDER BY at_ms, log_id) AS pause_ms
    FROM {{user_events}}),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000)
                  OVER (PARTITION BY user_id ORDER BY at_ms, log_id) AS session_no
    FROM pauses)
SELECT user_id, epoch_ms(min(at_ms)) AS session_start, epoch_ms(max(at_ms)) AS session_end,
       count(*) AS events, count(*) FILTER (log_type = 'payment') AS payments
FROM numbered
GROUP BY user_id, session_no
