-- One warning per user, ad and UTC day with over 100 clicks, at click 101.
WITH clicks AS (SELECT DISTINCT * FROM ad_click_log),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY ts, seq) AS n FROM clicks
)
SELECT user_id, ad_id, CAST(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS DATE) AS day, ts
FROM numbered WHERE n = 101
