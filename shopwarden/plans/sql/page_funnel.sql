WITH RECURSIVE events AS {{user_events}},
steps (step, log_type) AS (
    VALUES (1, 'home'), (2, 'product_list'), (3, 'product_detail'), (4, 'payment')),
reached (user_id, day, step, reached_ms) AS (
    SELECT user_id, day, 1, min(at_ms) FROM events WHERE log_type = 'home' GROUP BY user_id, day
    UNION ALL
    SELECT user_id, day, steps.step, min(at_ms)
    FROM reached JOIN events USING (user_id, day) JOIN steps USING (log_type)
    WHERE steps.step = reached.step + 1 AND at_ms > reached_ms
    GROUP BY user_id, day, steps.step)
SELECT day, steps.step, log_type, count(*) FILTER (reached.step = steps.step) AS users
FROM reached JOIN steps ON reached.step <= steps.step
GROUP BY day, steps.step, log_type
