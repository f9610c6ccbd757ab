SELECT
    item_id, restaurant_id, restaurants.name AS restaurant_name, location,
    menu_items.name AS item_name, category, price
FROM menu_items
JOIN restaurants USING (restaurant_id)
