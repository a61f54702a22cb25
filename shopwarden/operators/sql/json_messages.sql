SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM topic_messages
