-- Visitors by the day of their first page view, and the days on which they came back.
WITH days AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM user_behavior WHERE behavior = 'pv'),
cohorts AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM days),
sizes AS (SELECT cohort_day, count(DISTINCT user_id) AS size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_after, count(*) AS users, count(*) / any_value(size) AS share
FROM cohorts JOIN sizes USING (cohort_day) GROUP BY cohort_day, day
