-- Per hour: users with a view, those who later carted an item viewed then, and those who then bought it.
WITH e AS (SELECT DISTINCT user_id, item_id, behavior, ts, seq FROM user_behavior),
v AS (SELECT *, (ts // 3600 + 1) * 3600 AS window_end FROM e WHERE behavior = 'pv'),
c AS (
  SELECT v.window_end, v.user_id, c.item_id, c.ts, c.seq
  FROM v JOIN e c ON c.behavior = 'cart' AND c.user_id = v.user_id AND c.item_id = v.item_id AND (c.ts, c.seq) > (v.ts, v.seq)
),
b AS (
  SELECT c.window_end, c.user_id
  FROM c JOIN e b ON b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND (b.ts, b.seq) > (c.ts, c.seq)
)
SELECT v.window_end, count(DISTINCT v.user_id) AS viewers,
       coalesce((SELECT count(DISTINCT user_id) FROM c WHERE c.window_end = v.window_end), 0) AS carted,
       coalesce((SELECT count(DISTINCT user_id) FROM b WHERE b.window_end = v.window_end), 0) AS bought
FROM v GROUP BY v.window_end
