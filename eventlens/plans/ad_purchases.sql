-- Each purchase goes to the ad that its buyer clicked last at or before it.
WITH clicks AS (SELECT DISTINCT user_id, ad_id, ts, seq FROM ad_click_log),
bought AS (SELECT DISTINCT user_id, ts, seq FROM user_behavior WHERE behavior = 'buy'),
ranked AS (
    SELECT b.seq, b.user_id, c.ad_id, row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) AS k
    FROM bought b JOIN clicks c ON c.user_id = b.user_id AND c.ts <= b.ts
),
earned AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM ranked WHERE k = 1 GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(purchases), 0) AS purchases, coalesce(any_value(buyers), 0) AS buyers
FROM clicks LEFT JOIN earned USING (ad_id) GROUP BY ad_id
