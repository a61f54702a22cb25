WITH uses AS (
    SELECT DISTINCT user_id, device.userkey FROM behavior_logs
    WHERE user_id NOT IN ('', 'default_user') AND device.userkey NOT IN ('', 'Unknown'))
SELECT DISTINCT one.user_id, other.user_id AS neighbour
FROM uses AS one JOIN uses AS other USING (userkey)
