SELECT
    item_id,
    lower(rtrim(location, ' ')) AS location_key,
    row_number() OVER (PARTITION BY location_key ORDER BY price, item_id) AS position,
    (position + 19) // 20 AS page,
    restaurants.name AS restaurant_name,
    menu_items.name AS item_name,
    price
FROM menu_items
JOIN restaurants USING (restaurant_id)
WHERE lower(rtrim(category, ' ')) IN ('grills', 'noodles', 'wraps') AND price > 0 AND price <= 15
