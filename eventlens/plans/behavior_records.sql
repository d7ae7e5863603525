-- One comma-separated record per delivered behavior event.
SELECT concat_ws(',', CAST(user_id AS VARCHAR), CAST(item_id AS VARCHAR), coalesce(CAST(category_id AS VARCHAR), ''),
                 behavior, CAST(ts AS VARCHAR)) AS value
FROM (SELECT DISTINCT * FROM user_behavior)
