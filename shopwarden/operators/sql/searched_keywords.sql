SELECT DISTINCT log_id, user_id, at_ms, day, lower(trim(typed, {{white_space}})) AS keyword
FROM (SELECT *, unnest(keywords) AS typed FROM {{page_events}} WHERE log_type = 'search')
WHERE keyword <> ''
