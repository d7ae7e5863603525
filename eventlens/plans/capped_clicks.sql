-- The first 100 clicks per user, ad and UTC day.
WITH clicks AS (SELECT DISTINCT * FROM ad_click_log),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY ts, seq) AS n FROM clicks
)
SELECT user_id, ad_id, province, city, ts, seq FROM numbered WHERE n <= 100
