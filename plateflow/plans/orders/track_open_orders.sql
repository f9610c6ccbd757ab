SELECT
    restaurant_id,
    order_id,
    lower(rtrim(status, ' ')) AS status,
    count(*) AS line_count,
    CAST(
        floor(date_diff('microsecond', order_date, TIMESTAMP '2026-01-15 00:00:00') / 60e6)
        AS BIGINT
    ) AS waiting_minutes,
    row_number()
        OVER (PARTITION BY restaurant_id ORDER BY order_date NULLS LAST, order_id) AS queue_position
FROM food_orders
JOIN order_lines USING (order_id)
JOIN menu_items USING (item_id)
WHERE lower(rtrim(status, ' ')) IN ('pending', 'confirmed')
GROUP BY restaurant_id, order_id, food_orders.status, order_date
