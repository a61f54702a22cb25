SELECT review_id, coalesce(bool_or(label IN ('P0', 'P1')), false) AS flagged,
       coalesce(string_agg(term || '(' || label || ')', ',' ORDER BY list_position), '')
           AS labelled_terms
FROM order_reviews LEFT JOIN {{graded_terms}} ON contains(ai_review, term)
GROUP BY review_id
