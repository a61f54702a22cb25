SELECT topic, arrived_at::DATE AS day, count(*) AS messages,
       count(*) - count(payload) AS without_payload, count(payload) - count(doc) AS invalid_json,
       count(payload) - count(DISTINCT payload) AS repeats
FROM {{json_messages}}
GROUP BY ALL
