-- Warnings of too many ad clicks in a day, repeated failed logins and unpaid orders in one feed.
WITH clicks AS (SELECT DISTINCT user_id, ad_id, ts, seq FROM ad_click_log),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY ts, seq) AS n FROM clicks
),
attempts AS (SELECT DISTINCT user_id, status, ts, seq FROM login_log),
prev AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(ts) OVER w AS prev_ts FROM attempts
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
),
creates AS (SELECT DISTINCT order_id, ts FROM order_log WHERE event_type = 'create'),
unpaid AS (
    SELECT order_id, ts + 900 AS ts FROM creates c
    WHERE NOT EXISTS (
        SELECT 1 FROM order_log p
        WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND p.tx_id <> '' AND p.ts >= c.ts AND p.ts < c.ts + 900
    )
)
SELECT 'ad_clicks' AS kind, user_id, ad_id, CAST(NULL AS BIGINT) AS order_id, ts, 'Click over100times today' AS message
FROM numbered WHERE n = 101
UNION ALL
SELECT 'login_fail', user_id, NULL, NULL, ts, 'login fail in 2 seconds' FROM prev
WHERE status = 'fail' AND prev_status = 'fail' AND ts - prev_ts < 5
UNION ALL
SELECT 'order_timeout', NULL, NULL, order_id, ts, 'time out' FROM unpaid
