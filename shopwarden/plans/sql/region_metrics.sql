WITH events AS (SELECT day, user_id, gis.ip FROM {{page_events}}),
located AS (SELECT day, user_id, {{province_of_ip}} AS province FROM events)
SELECT day, province, count(*) AS events, count(DISTINCT user_id) AS users FROM located GROUP BY ALL
