WITH last_saves AS (
    SELECT item_id, restaurant_id, name, category, price, request_id
    FROM admin_requests
    WHERE action = 'save_item' AND item_id IS NOT NULL AND price IS NOT NULL
        AND restaurant_id IN (SELECT restaurant_id FROM restaurants)
        AND length(rtrim(name, ' ')) <= 100 AND coalesce(length(rtrim(category, ' ')), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY request_id DESC) = 1
),
saved_menu AS (
    SELECT * FROM last_saves
    UNION ALL
    SELECT *, NULL FROM menu_items ANTI JOIN last_saves USING (item_id)
)
SELECT
    item_id, s.restaurant_id, s.name, s.category, s.price,
    CASE
        WHEN m.item_id IS NULL THEN 'inserted'
        WHEN s.restaurant_id = m.restaurant_id AND s.name = m.name AND s.price = m.price
            AND s.category IS NOT DISTINCT FROM m.category THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM saved_menu AS s
LEFT JOIN menu_items AS m USING (item_id)
