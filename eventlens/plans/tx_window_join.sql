-- Pays and receipts of one transaction in the same 15 s tumbling window.
WITH pays AS (
    SELECT tx_id, order_id, ts AS pay_ts
    FROM (SELECT DISTINCT tx_id, order_id, ts, seq FROM order_log WHERE event_type = 'pay' AND tx_id <> '')
),
receipts AS (
    SELECT tx_id, pay_channel, ts AS receipt_ts FROM (SELECT DISTINCT tx_id, pay_channel, ts, seq FROM receipt_log)
)
SELECT p.tx_id, p.order_id, p.pay_ts, r.pay_channel, r.receipt_ts, (p.pay_ts // 15 + 1) * 15 AS window_end
FROM pays p JOIN receipts r ON p.tx_id = r.tx_id AND p.pay_ts // 15 = r.receipt_ts // 15
