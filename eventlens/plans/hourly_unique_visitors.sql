-- Exact distinct visitors per one-hour tumbling window.
SELECT (ts // 3600 + 1) * 3600 AS window_end, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv'
GROUP BY 1
