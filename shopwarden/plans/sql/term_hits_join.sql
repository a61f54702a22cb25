SELECT review_id, term, tier FROM order_reviews JOIN {{tiered_terms}} ON contains(ai_review, term)
