WITH RECURSIVE links AS {{device_links}},
reached (user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM violation_history
    WHERE violation_level = 'CRITICAL' AND NOT handled AND user_id NOT IN ('', 'default_user')
      AND user_id IN (SELECT user_id FROM behavior_logs)
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_source) FROM reached JOIN links USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour)
SELECT * FROM reached
