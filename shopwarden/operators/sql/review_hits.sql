-- Every review with its hits from the delimited list.
WITH found AS (
    SELECT review_id, list(term ORDER BY term) AS terms,
           list(term ORDER BY length(term) DESC, term) AS longest_first,
           count_if(tier = 'p0')::INTEGER AS p0_count, count_if(tier = 'p1')::INTEGER AS p1_count,
           count_if(tier = 'p2')::INTEGER AS p2_count
    FROM order_reviews JOIN {{tiered_terms}} ON contains(ai_review, term)
    GROUP BY review_id)
SELECT order_reviews.*, p0_count, p1_count, p2_count,
       terms IS NOT NULL AS flagged,
       coalesce(len(terms), 0)::INTEGER AS term_count,
       coalesce(array_to_string(terms, ','), '') AS sensitive_words,
       list_reduce([ai_review] || coalesce(longest_first, []),
                   lambda text, term: replace(text, term, '***')) AS masked_review
FROM order_reviews LEFT JOIN found USING (review_id)
