-- Each create with its first following pay that carries a transaction id.
WITH events AS (SELECT DISTINCT order_id, event_type, tx_id, ts, seq FROM order_log),
creates AS (SELECT DISTINCT order_id, ts FROM events WHERE event_type = 'create'),
paying AS (SELECT order_id, ts FROM events WHERE event_type = 'pay' AND tx_id <> ''),
matched AS (
    SELECT c.order_id, c.ts AS create_ts, min(p.ts) AS next_pay
    FROM creates c LEFT JOIN paying p ON p.order_id = c.order_id AND p.ts >= c.ts
    GROUP BY ALL
)
SELECT order_id, create_ts,
       CASE WHEN next_pay - create_ts < 900 THEN 'paid' ELSE 'timed_out' END AS status,
       CASE WHEN next_pay - create_ts < 900 THEN next_pay END AS pay_ts
FROM matched
