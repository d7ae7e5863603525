-- Per category and UTC day: users with a view, those who later carted an item viewed then, and those who then bought it.
WITH e AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts, seq FROM user_behavior),
v AS (
    SELECT *, CAST(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) AS DATE) AS day FROM e
    WHERE behavior = 'pv' AND category_id IS NOT NULL
),
steps AS (
    SELECT v.category_id, v.day, v.user_id, c.seq IS NOT NULL AS carted, b.seq IS NOT NULL AS bought
    FROM v
    LEFT JOIN e c ON c.behavior = 'cart' AND c.user_id = v.user_id AND c.item_id = v.item_id AND (c.ts, c.seq) > (v.ts, v.seq)
    LEFT JOIN e b ON b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND (b.ts, b.seq) > (c.ts, c.seq)
)
SELECT category_id, day, count(DISTINCT user_id) AS viewers, count(DISTINCT user_id) FILTER (carted) AS carted,
       count(DISTINCT user_id) FILTER (bought) AS bought
FROM steps GROUP BY ALL
