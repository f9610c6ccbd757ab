SELECT
    restaurant_id,
    CAST(
        row_number() OVER (PARTITION BY restaurant_id ORDER BY sum(quantity) DESC, item_id)
        AS INTEGER
    ) AS position,
    item_id, name AS item_name, CAST(sum(quantity) AS BIGINT) AS units,
    count(DISTINCT order_id) AS order_count,
    CAST(coalesce(sum(subtotal), 0) AS DECIMAL(20, 2)) AS revenue
FROM order_lines
JOIN food_orders USING (order_id)
JOIN menu_items USING (item_id)
WHERE quantity > 0 AND lower(rtrim(status, ' ')) = 'completed'
GROUP BY restaurant_id, item_id, name
QUALIFY position <= 3
