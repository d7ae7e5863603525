-- Slot count after every 100th view of each hour.
WITH views AS (SELECT DISTINCT seq, user_id, ts FROM user_behavior WHERE behavior = 'pv'),
numbered AS (
    SELECT (ts // 3600 + 1) * 3600 AS window_end, list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 59 + c) % 134217728) AS slot,
           row_number() OVER (PARTITION BY (ts // 3600 + 1) * 3600 ORDER BY ts, seq) AS n
    FROM views
),
firsts AS (SELECT window_end, slot, min(n) AS first_n FROM numbered GROUP BY ALL),
checkpoints AS (
    SELECT window_end, unnest(range(100, max(n) + 1, 100)) AS rows_seen FROM numbered GROUP BY window_end
)
SELECT c.window_end, CAST(c.rows_seen AS BIGINT) AS rows_seen, count(*) AS uv
FROM checkpoints c JOIN firsts f ON f.window_end = c.window_end AND f.first_n <= c.rows_seen
GROUP BY ALL
