WITH strikes AS (
    SELECT msg_id, user_id, arrived_at FROM {{moderated_comments}} WHERE is_strike
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY arrived_at, msg_id) = 1)
SELECT this.msg_id, user_id, this.arrived_at, count(*) AS strikes
FROM strikes AS this JOIN strikes AS other USING (user_id)
WHERE other.arrived_at <= this.arrived_at AND other.arrived_at > this.arrived_at - INTERVAL 24 HOURS
GROUP BY ALL
HAVING count(*) >= 3
