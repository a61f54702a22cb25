WITH decoded AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.user_comment') = 'VARCHAR'
                THEN doc ->> '$.user_comment' END AS comment,
           CASE WHEN doc IS NULL THEN 'invalid_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                WHEN comment IS NULL AND (doc -> '$.user_comment')::VARCHAR
                     NOT IN ('null', 'false', '0', '0.0', '[]', '{}') THEN 'bad_comment' END AS error
    FROM {{json_messages}}
    WHERE topic = 'comments' AND payload IS NOT NULL),
found AS (
    SELECT msg_id, string_agg(term, ',' ORDER BY term) AS terms
    FROM decoded JOIN {{plain_terms}} ON contains(lower(comment), term)
    GROUP BY msg_id)
SELECT decoded.*, terms IS NOT NULL AS blocked, coalesce(terms, '') AS sensitive_words,
       left(comment, 100) || if(length(comment) > 100, '...', '') AS preview,
       if(json_exists(doc, '$.order_id'), doc ->> '$.order_id', '') AS order_id,
       if(json_exists(doc, '$.user_id'), doc ->> '$.user_id', '') AS user_id,
       blocked AND json_type(doc, '$.user_id') = 'VARCHAR'
           AND user_id NOT IN ('', 'default_user') AS is_strike
FROM decoded LEFT JOIN found USING (msg_id)
