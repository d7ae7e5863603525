-- A running slot count per hour, one row per view that brings a new slot.
WITH views AS (SELECT DISTINCT seq, user_id, ts FROM user_behavior WHERE behavior = 'pv'),
slots AS (
    SELECT (ts // 3600 + 1) * 3600 AS window_end, ts, seq, list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 59 + c) % 134217728) AS slot FROM views
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY window_end, slot ORDER BY ts, seq) AS k FROM slots
)
SELECT window_end, ts, row_number() OVER (PARTITION BY window_end ORDER BY ts, seq) AS uv
FROM firsts WHERE k = 1
