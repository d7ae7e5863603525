-- Reconciliation rows with their output label.
WITH pays AS (
    SELECT tx_id, order_id, ts AS pay_ts
    FROM (SELECT DISTINCT tx_id, order_id, ts, seq FROM order_log WHERE event_type = 'pay' AND tx_id <> '')
),
receipts AS (
    SELECT tx_id, pay_channel, ts AS receipt_ts FROM (SELECT DISTINCT tx_id, pay_channel, ts, seq FROM receipt_log)
),
recon AS (
    SELECT CASE WHEN p.tx_id IS NULL THEN 'unmatched_receipt' WHEN r.tx_id IS NULL THEN 'unmatched_pay'
                ELSE 'matched' END AS status,
           coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.pay_channel, r.receipt_ts
    FROM pays p FULL OUTER JOIN receipts r
      ON p.tx_id = r.tx_id AND r.receipt_ts - p.pay_ts BETWEEN -3 AND 5
)
SELECT status AS label, * FROM recon
