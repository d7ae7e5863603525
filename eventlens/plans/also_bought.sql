-- The three items that most buyers of an item bought too.
WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank FROM pairs)
SELECT item_id, rank, other_item_id, buyers FROM ranked WHERE rank <= 3
