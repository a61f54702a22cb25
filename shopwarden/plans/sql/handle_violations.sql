WITH marked AS (
    SELECT *, coalesce(NOT handled AND user_id IN (
                  SELECT user_id FROM violation_history WHERE {{is_pending}}), false) AS changed
    FROM violation_history)
SELECT id, user_id, violation_level, handled OR changed AS handled, changed FROM marked
