-- Page views per one-hour tumbling window.
SELECT (ts // 3600 + 1) * 3600 AS window_end, count(*) AS cnt
FROM (SELECT DISTINCT seq, ts FROM user_behavior WHERE behavior = 'pv')
GROUP BY 1
