-- One row per user of the behavior, ad-click and login logs.
WITH b AS (SELECT DISTINCT user_id, category_id, behavior, ts, seq FROM user_behavior),
c AS (SELECT DISTINCT user_id, ts, seq FROM ad_click_log),
l AS (SELECT DISTINCT user_id, status, ts, seq FROM login_log),
e AS (
    SELECT user_id, ts, behavior AS what, 'b' AS log FROM b
    UNION ALL SELECT user_id, ts, NULL, 'c' FROM c
    UNION ALL SELECT user_id, ts, status, 'l' FROM l
),
viewed AS (
    SELECT user_id, category_id, count(*) AS n FROM b WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL
),
liked AS (
    SELECT user_id, category_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category_id) AS place FROM viewed
),
totals AS (
    SELECT user_id, count(*) FILTER (log = 'b' AND what = 'pv') AS views, count(*) FILTER (log = 'b' AND what = 'cart') AS carts,
           count(*) FILTER (log = 'b' AND what = 'fav') AS favs, count(*) FILTER (log = 'b' AND what = 'buy') AS buys,
           count(*) FILTER (log = 'c') AS ad_clicks, count(*) FILTER (log = 'l' AND what = 'success') AS logins,
           count(*) FILTER (log = 'l' AND what = 'fail') AS login_fails, min(ts) AS first_seen, max(ts) AS last_seen
    FROM e GROUP BY user_id
)
SELECT t.user_id, views, carts, favs, buys, category_id AS top_category, ad_clicks, logins, login_fails, first_seen, last_seen
FROM totals t LEFT JOIN liked k ON k.user_id = t.user_id AND place = 1
