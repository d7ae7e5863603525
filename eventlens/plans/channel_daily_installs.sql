-- Installs per channel and day, with those that the same user uninstalled later.
WITH e AS (SELECT DISTINCT user_id, channel, behavior, ts, seq FROM app_marketing),
i AS (
  SELECT channel, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
         EXISTS (SELECT 1 FROM e u WHERE u.behavior = 'UNINSTALL' AND u.user_id = e.user_id AND (u.ts, u.seq) > (e.ts, e.seq)) AS gone
  FROM e WHERE behavior = 'INSTALL'
)
SELECT channel, day, count(*) AS installs, count(*) FILTER (gone) AS uninstalled, count(*) FILTER (gone) / count(*) AS uninstall_share
FROM i GROUP BY channel, day
