WITH uses AS (
    SELECT user_id, at_ms, log_id, device.userkey AS userkey,
           lag(device.userkey) OVER (PARTITION BY user_id ORDER BY at_ms, log_id) AS previous
    FROM {{user_events}} WHERE device.userkey NOT IN ('', 'Unknown')),
numbered AS (
    SELECT *, count(*) FILTER (userkey IS DISTINCT FROM previous)
                  OVER (PARTITION BY user_id ORDER BY at_ms, log_id) AS run_no
    FROM uses)
SELECT user_id, run_no, userkey, epoch_ms(min(at_ms)) AS valid_from,
       epoch_ms(lead(min(at_ms)) OVER (PARTITION BY user_id ORDER BY run_no)) AS valid_to,
       count(*) AS events
FROM numbered
GROUP BY user_id, run_no, userkey
