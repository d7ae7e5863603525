-- Pays with no receipt of the transaction within [-3 s, +5 s].
WITH pays AS (
    SELECT tx_id, order_id, ts AS pay_ts
    FROM (SELECT DISTINCT tx_id, order_id, ts, seq FROM order_log WHERE event_type = 'pay' AND tx_id <> '')
),
receipts AS (
    SELECT tx_id, pay_channel, ts AS receipt_ts FROM (SELECT DISTINCT tx_id, pay_channel, ts, seq FROM receipt_log)
)
SELECT tx_id, order_id, pay_ts FROM pays p
WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.tx_id = p.tx_id AND r.receipt_ts - p.pay_ts BETWEEN -3 AND 5)
