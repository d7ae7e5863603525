-- Fails directly after a fail of the same account less than 5 s earlier.
WITH attempts AS (SELECT DISTINCT user_id, status, ts, seq FROM login_log),
prev AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(ts) OVER w AS prev_ts FROM attempts
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT user_id, prev_ts AS first_fail_ts, ts AS last_fail_ts FROM prev
WHERE status = 'fail' AND prev_status = 'fail' AND ts - prev_ts < 5
