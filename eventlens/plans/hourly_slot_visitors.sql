-- Distinct one-hash bitmap slots of the visitors per one-hour tumbling window.
SELECT (ts // 3600 + 1) * 3600 AS window_end, count(DISTINCT list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 59 + c) % 134217728)) AS uv
FROM user_behavior WHERE behavior = 'pv'
GROUP BY 1
