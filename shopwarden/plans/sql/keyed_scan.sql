SELECT row_key, row_number() OVER (ORDER BY row_key)::INTEGER AS scan_position,
       count(*)::INTEGER AS cell_count,
       max(cell_value) FILTER (qualifier = 'nick') AS nick,
       max(cell_value) FILTER (qualifier = 'city') AS city,
       max(cell_value) FILTER (qualifier = 'points') AS points,
       max(cell_value) FILTER (qualifier = 'vip') AS vip
FROM {{live_cells}}
GROUP BY row_key
QUALIFY scan_position <= 100
