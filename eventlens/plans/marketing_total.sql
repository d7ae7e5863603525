-- All marketing actions except uninstalls per one-hour window sliding by ten seconds.
WITH kept AS (SELECT DISTINCT seq, ts FROM app_marketing WHERE behavior <> 'UNINSTALL')
SELECT (ts // 10000 - k) * 10 AS window_start, 'total channel' AS channel, 'total behavior' AS behavior,
       count(*) AS cnt
FROM kept, range(0, 360) AS r(k) GROUP BY ALL
