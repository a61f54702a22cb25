SELECT day, coalesce(nullif(lower(trim(device.plat, {{white_space}})), ''), 'unknown') AS plat,
       coalesce(nullif(lower(trim(device.brand, {{white_space}})), ''), 'unknown') AS brand,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM {{page_events}}
GROUP BY ALL
