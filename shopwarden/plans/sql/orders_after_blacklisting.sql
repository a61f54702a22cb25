SELECT placed.order_id, user_id, count(*) AS entries, min(arrived_at) AS first_listed_at,
       last(msg_id ORDER BY arrived_at, msg_id) AS last_msg_id
FROM {{distinct_orders}} AS placed JOIN {{moderated_comments}} USING (user_id)
WHERE is_strike AND epoch_us(arrived_at) <= at_ms * 1000
GROUP BY ALL
