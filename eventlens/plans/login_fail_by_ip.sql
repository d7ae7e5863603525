-- Fails directly after a fail from the same address less than 5 s earlier.
WITH attempts AS (SELECT DISTINCT ip, status, ts, seq FROM login_log WHERE ip IS NOT NULL),
prev AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(ts) OVER w AS prev_ts FROM attempts
    WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
)
SELECT ip, prev_ts AS first_fail_ts, ts AS last_fail_ts FROM prev
WHERE status = 'fail' AND prev_status = 'fail' AND ts - prev_ts < 5
