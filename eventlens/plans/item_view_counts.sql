-- Page views per item in one-hour windows sliding by five minutes.
WITH views AS (
    SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE behavior = 'pv'
)
SELECT (ts // 300 - k) * 300 + 3600 AS window_end, item_id, count(*) AS cnt
FROM views, range(0, 12) AS r(k)
GROUP BY ALL
