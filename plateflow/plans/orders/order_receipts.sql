SELECT
    order_id, customer_id, order_date, total_amount,
    count(DISTINCT restaurant_id) AS restaurant_count,
    coalesce(
        list(
            struct_pack(
                order_detail_id, item_id, item_name := name, restaurant_id, quantity, subtotal
            )
            ORDER BY order_detail_id
        ) FILTER (order_detail_id IS NOT NULL),
        []
    ) AS lines
FROM food_orders
LEFT JOIN order_lines USING (order_id)
LEFT JOIN menu_items USING (item_id)
GROUP BY order_id, customer_id, order_date, total_amount
