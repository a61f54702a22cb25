SELECT review_id, masked_review, term_count FROM {{review_hits}}
