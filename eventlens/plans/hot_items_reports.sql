-- The hot-items ranking as one text report per window.
WITH views AS (SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE behavior = 'pv'),
counts AS (
    SELECT (ts // 300 - k) * 300 + 3600 AS window_end, item_id, count(*) AS cnt
    FROM views, range(0, 12) AS r(k) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk FROM counts
)
SELECT window_end,
       'time:' || strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No' || rnk || ':item_id=' || item_id || ' views=' || cnt, chr(10) ORDER BY rnk)
       || chr(10) || repeat('=', 34) AS report
FROM ranked WHERE rnk <= 3 GROUP BY window_end
