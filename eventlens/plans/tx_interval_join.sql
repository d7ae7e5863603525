-- Pays with every receipt of the transaction from 20 s before to 15 s after.
WITH pays AS (
    SELECT tx_id, order_id, ts AS pay_ts
    FROM (SELECT DISTINCT tx_id, order_id, ts, seq FROM order_log WHERE event_type = 'pay' AND tx_id <> '')
),
receipts AS (
    SELECT tx_id, pay_channel, ts AS receipt_ts FROM (SELECT DISTINCT tx_id, pay_channel, ts, seq FROM receipt_log)
)
SELECT p.tx_id, p.order_id, p.pay_ts, r.pay_channel, r.receipt_ts
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND r.receipt_ts BETWEEN p.pay_ts - 20 AND p.pay_ts + 15
