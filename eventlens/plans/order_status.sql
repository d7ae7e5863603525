-- Each order's payment outcome from its first create and first pay after it.
WITH events AS (SELECT DISTINCT order_id, event_type, tx_id, ts, seq FROM order_log),
firsts AS (
    SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
           min(ts) FILTER (WHERE event_type = 'pay') AS first_pay
    FROM events GROUP BY order_id
),
after AS (
    SELECT f.order_id, f.c, f.first_pay, min(e.ts) AS p
    FROM firsts f LEFT JOIN events e
      ON e.order_id = f.order_id AND e.event_type = 'pay' AND e.ts >= f.c
    GROUP BY ALL
),
status AS (
    SELECT order_id, CASE WHEN p IS NULL THEN 'timed_out' WHEN p - c < 900 THEN 'paid' ELSE 'paid_late' END
           AS status, c AS create_ts, p AS pay_ts
    FROM after WHERE c IS NOT NULL
    UNION ALL
    SELECT order_id, 'pay_without_create', NULL, first_pay FROM after
    WHERE first_pay IS NOT NULL AND (c IS NULL OR first_pay < c)
)
SELECT * FROM status
