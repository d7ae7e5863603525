-- Top three item categories by views per one-hour window sliding by five minutes.
WITH views AS (
    SELECT DISTINCT seq, category_id, ts FROM user_behavior
    WHERE behavior = 'pv' AND category_id IS NOT NULL
),
counts AS (
    SELECT (ts // 300 - k) * 300 + 3600 AS window_end, category_id, count(*) AS cnt
    FROM views, range(0, 12) AS r(k) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS rnk FROM counts
)
SELECT window_end, CAST(rnk AS INTEGER) AS rank, category_id, cnt FROM ranked WHERE rnk <= 3
