SELECT review_id, count(term) > 0 AS has_sensitive_content,
       coalesce(string_agg(term, ',' ORDER BY term) FILTER (tier = 'p0'), '') AS p0_terms,
       coalesce(string_agg(term, ',' ORDER BY term) FILTER (tier = 'p1'), '') AS p1_terms,
       coalesce(string_agg(term, ',' ORDER BY term) FILTER (tier = 'p2'), '') AS p2_terms
FROM order_reviews LEFT JOIN {{tiered_terms}} ON contains(ai_review, term)
GROUP BY review_id
