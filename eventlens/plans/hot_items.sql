-- Top three items by views per one-hour window sliding by five minutes.
WITH views AS (
    SELECT DISTINCT seq, item_id, ts FROM user_behavior WHERE behavior = 'pv'
),
win AS (
    SELECT item_id, (CAST(floor(ts / 300) AS BIGINT) - k) * 300 + 3600 AS window_end
    FROM views, range(0, 12) AS r(k)
),
counts AS (
    SELECT window_end, item_id, count(*) AS cnt FROM win GROUP BY window_end, item_id
),
ranked AS (
    SELECT window_end, item_id, cnt,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS rnk
    FROM counts
)
SELECT window_end, CAST(rnk AS INTEGER) AS rank, item_id, cnt FROM ranked WHERE rnk <= 3
