SELECT msg_id, error, payload AS raw_data FROM {{moderated_comments}} WHERE error IS NOT NULL
