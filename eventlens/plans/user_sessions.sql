-- Each user's events, cut where half an hour or more passes between two of them.
WITH e AS (SELECT DISTINCT user_id, item_id, behavior, ts, seq FROM user_behavior),
s AS (SELECT *, ts - lag(ts) OVER w < 1800 AS goes_on FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
n AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts, seq) AS k FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions, count(DISTINCT item_id) AS items,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM n GROUP BY user_id, k
