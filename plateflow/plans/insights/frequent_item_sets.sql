WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, item_id FROM order_lines WHERE quantity > 0
),
occurrences AS (
    SELECT order_id, item_id AS last_item, CAST(item_id AS VARCHAR) AS item_set, 1 AS set_size
    FROM baskets
    UNION ALL
    SELECT order_id, item_id, item_set || ',' || item_id, set_size + 1
    FROM occurrences
    JOIN baskets USING (order_id)
    WHERE item_id > last_item AND set_size < 5
    QUALIFY count(*) OVER (PARTITION BY item_set, item_id) >= 10
)
SELECT item_set, set_size, count(*) AS order_count FROM occurrences WHERE set_size > 1 GROUP BY ALL
