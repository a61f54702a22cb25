SELECT topic, count(*) AS received, count(*) - count(payload) AS skipped,
       count(payload) AS published, count(DISTINCT payload) AS distinct_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM topic_messages
GROUP BY topic
