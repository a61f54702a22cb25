WITH pages AS (
    SELECT day, coalesce(nullif(log_type, ''), 'unknown') AS log_type, count(*) AS page_views,
           count(DISTINCT user_id) AS users
    FROM {{page_events}}
    GROUP BY 1, 2)
SELECT *, page_views / sum(page_views) OVER (PARTITION BY day) AS day_share FROM pages
