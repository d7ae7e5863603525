-- Successes after at least two fails in a row, each less than 5 s before the next attempt.
WITH attempts AS (SELECT DISTINCT user_id, ip, status, ts, seq FROM login_log),
linked AS (
    SELECT *, coalesce(lag(status) OVER w = 'fail' AND ts - lag(ts) OVER w < 5, false) AS goes_on
    FROM attempts WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
),
runs AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY user_id ORDER BY ts, seq) AS run FROM linked),
counted AS (
    SELECT *, min(ts) OVER r AS first_fail_ts, count(*) FILTER (status = 'fail') OVER r AS fails
    FROM runs WINDOW r AS (PARTITION BY user_id, run)
)
SELECT user_id, first_fail_ts, ts AS success_ts, fails, ip FROM counted WHERE status = 'success' AND fails >= 2
