WITH reviews AS {{review_hits}},
offenders AS (
    SELECT user_id AS offender FROM violation_history UNION SELECT user_id FROM reviews WHERE flagged)
SELECT offender AS user_id, past.*, written.*, bought.*
FROM offenders,
     (SELECT count(*) AS violations, count(CASE WHEN {{is_pending}} THEN 1 END) AS pending,
             ['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'][
                 min(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], violation_level))
             ] AS worst_level
      FROM violation_history WHERE user_id = offender) AS past,
     (SELECT count(*) AS reviews, count(CASE WHEN flagged THEN 1 END) AS flagged_reviews
      FROM reviews WHERE user_id = offender) AS written,
     (SELECT count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS order_amount
      FROM {{distinct_orders}} WHERE user_id = offender) AS bought
WHERE offender IS NOT NULL
