WITH RECURSIVE links AS {{device_links}},
reachable (member, user_id) AS (
    SELECT user_id, user_id FROM behavior_logs WHERE user_id NOT IN ('', 'default_user')
    UNION SELECT member, neighbour FROM reachable JOIN links USING (user_id)),
members AS (SELECT member, min(user_id) AS group_id FROM reachable GROUP BY member)
SELECT member AS user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(violator) OVER (PARTITION BY group_id) AS group_violators
FROM members
LEFT JOIN (SELECT DISTINCT user_id AS violator FROM violation_history) ON member = violator
