WITH searches AS (
    SELECT keyword, EXISTS (
               FROM {{user_events}} AS paid
               WHERE paid.log_type = 'payment' AND paid.user_id = searched.user_id
                 AND paid.at_ms - searched.at_ms BETWEEN 1 AND 3600000) AS converts
    FROM {{searched_keywords}} AS searched
    WHERE user_id NOT IN ('', 'default_user'))
SELECT keyword, count(*) AS searches, count(*) FILTER (converts) AS converted,
       avg(converts::INTEGER) AS conversion
FROM searches
GROUP BY keyword
