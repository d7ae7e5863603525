-- Per raw log: how far events trail the latest of those that arrived before them, in milliseconds.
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
times AS (
    SELECT DISTINCT 'access_lines' AS log, seq, CAST(epoch_ms(ts) AS BIGINT) AS t FROM requests
    UNION SELECT 'user_behavior', seq, ts * 1000 FROM user_behavior
    UNION SELECT 'app_marketing', seq, ts FROM app_marketing
    UNION SELECT 'ad_click_log', seq, ts * 1000 FROM ad_click_log
    UNION SELECT 'login_log', seq, ts * 1000 FROM login_log
    UNION SELECT 'order_log', seq, ts * 1000 FROM order_log
    UNION SELECT 'receipt_log', seq, ts * 1000 FROM receipt_log
),
late AS (
    SELECT log, greatest(coalesce(max(t) OVER (PARTITION BY log ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS ms
    FROM times
),
placed AS (
    SELECT log, ms, row_number() OVER (PARTITION BY log ORDER BY ms) AS place, count(*) OVER (PARTITION BY log) AS events FROM late
)
SELECT log, count(*) AS events, count(*) FILTER (ms > 0) AS late, max(ms) AS max_lateness_ms,
       min(ms) FILTER (place * 1000 >= events * 999) AS usual_lateness_ms
FROM placed GROUP BY log
