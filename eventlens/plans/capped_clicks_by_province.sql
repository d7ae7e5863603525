-- Ad clicks per province and sliding window after the daily cap.
WITH clicks AS (SELECT DISTINCT * FROM ad_click_log),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY ts, seq) AS n FROM clicks
)
SELECT (ts // 10 - k) * 10 + 3600 AS window_end, province, count(*) AS cnt
FROM numbered, range(0, 360) AS r(k) WHERE n <= 100 GROUP BY ALL
