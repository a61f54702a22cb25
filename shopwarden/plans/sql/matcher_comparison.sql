SELECT plain.flagged AS by_plain, delimited.flagged AS by_delimited, graded.flagged AS by_graded,
       count(*) AS reviews, count(*) FILTER (abusive) AS judged_abusive,
       count(*) FILTER (NOT abusive) AS judged_fine
FROM {{review_hits}} AS delimited
JOIN {{match_terms_folded}} AS plain USING (review_id)
JOIN {{match_labelled}} AS graded USING (review_id)
GROUP BY ALL
