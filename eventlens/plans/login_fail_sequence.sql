-- Three adjacent fails of one account, the last less than 2 s after the first.
WITH attempts AS (SELECT DISTINCT user_id, status, ts, seq FROM login_log),
runs AS (
    SELECT user_id, ts AS last_ts, lag(ts, 2) OVER w AS first_ts,
           status = 'fail' AND lag(status) OVER w = 'fail' AND lag(status, 2) OVER w = 'fail' AS matches
    FROM attempts WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT user_id, first_ts, last_ts FROM runs WHERE matches AND last_ts - first_ts < 2
