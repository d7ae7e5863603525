-- Page views, exact visitors and bitmap-slot visitors per hour.
WITH views AS (SELECT DISTINCT seq, user_id, ts FROM user_behavior WHERE behavior = 'pv')
SELECT (ts // 3600 + 1) * 3600 AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(DISTINCT list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT)), lambda h, c: (h * 59 + c) % 134217728)) AS uv_slots
FROM views GROUP BY 1
