WITH moves AS (
    SELECT lag(coalesce(log_type, 'unknown')) OVER journey AS from_page,
           coalesce(log_type, 'unknown') AS to_page, at_ms - lag(at_ms) OVER journey AS pause_ms
    FROM {{user_events}}
    WINDOW journey AS (PARTITION BY user_id ORDER BY at_ms, log_id))
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(pause_ms) / 1000 AS mean_seconds
FROM moves
WHERE pause_ms <= 1800000
GROUP BY from_page, to_page
