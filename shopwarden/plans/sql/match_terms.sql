SELECT review_id, flagged, sensitive_words FROM {{review_hits}}
