SELECT day, keyword, count(*) AS searches, count(DISTINCT user_id) AS users,
       row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, keyword)::INTEGER AS day_rank
FROM {{searched_keywords}}
GROUP BY day, keyword
