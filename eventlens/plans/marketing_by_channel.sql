-- Marketing actions per channel and behavior, uninstalls excluded, per sliding window.
WITH kept AS (SELECT DISTINCT seq, channel, behavior, ts FROM app_marketing WHERE behavior <> 'UNINSTALL')
SELECT (ts // 10000 - k) * 10 AS window_start, channel, behavior, count(*) AS cnt
FROM kept, range(0, 360) AS r(k) GROUP BY ALL
