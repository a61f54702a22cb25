SELECT id, order_id, user_id, total_amount, violation_handled, false AS appended
FROM enriched_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM enriched_history)
           + row_number() OVER (ORDER BY ds NULLS LAST, order_id),
       order_id, user_id, total_amount, false, true
FROM order_details
