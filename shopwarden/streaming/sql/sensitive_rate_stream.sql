SELECT make_timestamp((epoch_us(arrived_at) // 900000000 - back) * 900000000) AS window_start,
       count(*) - count(error) AS comments, count(*) FILTER (is_blocked) AS blocked,
       count(error) AS errors, blocked / greatest(comments, 1) AS blocked_share
FROM (SELECT arrived_at, error, blocked AS is_blocked, unnest(range(4)) AS back
      FROM {{moderated_comments}})
GROUP BY window_start
