-- Receipts with no pay of the transaction within range.
WITH pays AS (
    SELECT tx_id, order_id, ts AS pay_ts
    FROM (SELECT DISTINCT tx_id, order_id, ts, seq FROM order_log WHERE event_type = 'pay' AND tx_id <> '')
),
receipts AS (
    SELECT tx_id, pay_channel, ts AS receipt_ts FROM (SELECT DISTINCT tx_id, pay_channel, ts, seq FROM receipt_log)
)
SELECT tx_id, pay_channel, receipt_ts FROM receipts r
WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE r.tx_id = p.tx_id AND r.receipt_ts - p.pay_ts BETWEEN -3 AND 5)
