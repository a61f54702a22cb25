WITH activity AS (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day
    FROM {{user_events}} WHERE at_ms <> 0),
cohorts AS (SELECT cohort_day, count(DISTINCT user_id) AS members FROM activity GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_offset, count(*) AS users,
       count(*) / members AS retention
FROM activity JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day, members
