-- Top five non-static urls per ten-minute window sliding by five seconds.
WITH requests AS (
WITH toks AS (
    SELECT seq, string_split(line, ' ') AS t FROM access_lines
),
cut AS (
    SELECT seq, t, regexp_replace(t[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS raw_time
    FROM toks WHERE len(t) >= 7
)
SELECT DISTINCT seq,
       regexp_replace(t[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS client_id,
       regexp_replace(t[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id,
       regexp_replace(t[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS method,
       regexp_replace(t[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
       try_strptime(raw_time, '%d/%m/%Y:%H:%M:%S') AS ts
FROM cut
WHERE regexp_matches(raw_time, '^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(raw_time, '%d/%m/%Y:%H:%M:%S') IS NOT NULL
),
kept AS (
    SELECT url, CAST(epoch(ts) AS BIGINT) AS t FROM requests
    WHERE NOT (suffix(url, '.css') OR suffix(url, '.js'))
),
counts AS (
    SELECT (t // 5 - k) * 5 + 600 AS window_end, url, count(*) AS cnt
    FROM kept, range(0, 120) AS r(k) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rnk FROM counts
)
SELECT window_end, CAST(rnk AS INTEGER) AS rank, url, cnt FROM ranked WHERE rnk <= 5
