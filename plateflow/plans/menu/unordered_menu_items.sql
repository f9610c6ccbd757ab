SELECT
    item_id, restaurant_id,
    max(order_date) FILTER (lower(rtrim(status, ' ')) <> 'cancelled') AS last_ordered,
    count(order_detail_id) = 0 AS deletable
FROM menu_items
LEFT JOIN order_lines USING (item_id)
LEFT JOIN food_orders USING (order_id)
GROUP BY item_id, restaurant_id
HAVING last_ordered IS NULL OR last_ordered < TIMESTAMP '2025-10-01 00:00:00'
