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
),
last_prices AS (
    SELECT item_id, arg_max(price, request_id) AS new_price, max(request_id) AS priced_by
    FROM admin_requests
    WHERE action = 'set_price' AND price IS NOT NULL
    GROUP BY item_id
),
items AS (
    SELECT
        item_id, restaurant_id, name, category,
        CASE WHEN priced_by < request_id THEN price ELSE coalesce(new_price, price) END AS price
    FROM saved_menu
    LEFT JOIN last_prices USING (item_id)
)
SELECT
    item_id, restaurant_id, restaurants.name AS restaurant_name, location,
    items.name AS item_name, category, price
FROM items
JOIN restaurants USING (restaurant_id)
