WITH hits AS (
    SELECT id, term FROM enriched_history JOIN {{tiered_terms}} ON contains(ai_review, term)),
new_pieces AS (
    FROM (SELECT id, term, unnest(string_split(term, ',')) AS piece FROM hits) WHERE piece <> ''),
old_pieces AS (
    FROM (SELECT id, unnest(string_split(sensitive_words, ',')) AS piece FROM enriched_history)
    WHERE piece <> ''),
added AS (
    SELECT id, string_agg(DISTINCT term, ',' ORDER BY term) AS terms
    FROM new_pieces ANTI JOIN old_pieces USING (id, piece) GROUP BY id),
removed AS (
    SELECT id, string_agg(DISTINCT piece, ',' ORDER BY piece) AS terms
    FROM old_pieces ANTI JOIN new_pieces USING (id, piece) GROUP BY id)
FROM (
    SELECT id, has_sensitive_content AS was_flagged, id IN (SELECT id FROM hits) AS now_flagged,
           coalesce(added.terms, '') AS added_terms, coalesce(removed.terms, '') AS removed_terms
    FROM enriched_history LEFT JOIN added USING (id) LEFT JOIN removed USING (id))
WHERE was_flagged IS DISTINCT FROM now_flagged OR added_terms <> '' OR removed_terms <> ''
