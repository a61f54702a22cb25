-- The blacklist without its ids, whose order is open.
SELECT msg_id, user_id, order_id, left(comment, 1000) AS sensitive_comment, sensitive_words,
       if(json_exists(doc, '$.ds'), doc ->> '$.ds', '') AS ds,
       CASE WHEN NOT json_exists(doc, '$.ts') THEN 0
            WHEN json_type(doc, '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN try_cast(trunc((doc ->> '$.ts')::DOUBLE) AS BIGINT) END AS ts,
       'ACTIVE' AS status
FROM {{moderated_comments}}
WHERE blocked AND length(user_id) <= 255 AND length(order_id) <= 255
  AND coalesce(length(ds), 0) <= 20
