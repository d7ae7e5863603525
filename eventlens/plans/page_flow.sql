-- Steps between neighbouring non-static requests of one address under half an hour apart, with their share by page.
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
    SELECT client_id, url, seq, CAST(epoch(ts) AS BIGINT) AS t FROM requests
    WHERE NOT (suffix(url, '.css') OR suffix(url, '.js'))
),
moves AS (
    SELECT lag(url) OVER w AS from_url, url AS to_url, t - lag(t) OVER w AS gap FROM kept
    WINDOW w AS (PARTITION BY client_id ORDER BY t, seq)
),
steps AS (SELECT from_url, to_url, count(*) AS cnt FROM moves WHERE gap < 1800 GROUP BY ALL)
SELECT *, cnt / sum(cnt) OVER (PARTITION BY from_url) AS share FROM steps
