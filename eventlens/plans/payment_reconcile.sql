-- Every created order followed through payment to its receipt.
WITH events AS (SELECT DISTINCT order_id, event_type, tx_id, ts, seq FROM order_log),
c AS (SELECT order_id, min(ts) AS c FROM events WHERE event_type = 'create' GROUP BY order_id),
p AS (
    SELECT c.order_id, c.c, e.ts, e.tx_id,
           row_number() OVER (PARTITION BY c.order_id ORDER BY e.ts, e.seq) AS k
    FROM c JOIN events e ON e.order_id = c.order_id AND e.event_type = 'pay' AND e.ts >= c.c
),
base AS (
    SELECT c.order_id, c.c AS create_ts, p.ts AS pay_ts, nullif(p.tx_id, '') AS tx_id
    FROM c LEFT JOIN p ON p.order_id = c.order_id AND p.k = 1
),
receipts AS (SELECT DISTINCT tx_id, pay_channel, ts, seq FROM receipt_log)
SELECT b.order_id, b.create_ts,
       CASE WHEN b.pay_ts IS NULL THEN 'timed_out' WHEN b.pay_ts - b.create_ts < 900 THEN 'paid' ELSE 'paid_late' END
       AS status,
       b.pay_ts, b.tx_id, min(r.ts) AS receipt_ts
FROM base b LEFT JOIN receipts r ON r.tx_id = b.tx_id AND r.ts - b.pay_ts BETWEEN -3 AND 5
GROUP BY ALL
