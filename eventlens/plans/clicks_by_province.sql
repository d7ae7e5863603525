-- Ad clicks per province per one-hour window sliding by ten seconds.
WITH clicks AS (SELECT DISTINCT seq, province, ts FROM ad_click_log)
SELECT (ts // 10 - k) * 10 + 3600 AS window_end, province, count(*) AS cnt
FROM clicks, range(0, 360) AS r(k) GROUP BY ALL
