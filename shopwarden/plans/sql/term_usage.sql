SELECT term, count(review_id) AS reviews, count(DISTINCT user_id) AS users,
       count(*) FILTER (term_count = 1) AS sole_hits, count(abusive) AS judged,
       avg(abusive::INTEGER) AS confirmed_share
FROM {{tiered_terms}} LEFT JOIN {{review_hits}} ON contains(ai_review, term)
GROUP BY term
