WITH orphans (table_name, column_name, row_key, missing_key) AS (
    SELECT 'menu_items', 'restaurant_id', item_id, restaurant_id
    FROM menu_items ANTI JOIN restaurants USING (restaurant_id)
    UNION ALL
    SELECT 'food_orders', 'customer_id', order_id, customer_id
    FROM food_orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'order_lines', 'order_id', order_detail_id, order_id
    FROM order_lines ANTI JOIN food_orders USING (order_id)
    UNION ALL
    SELECT 'order_lines', 'item_id', order_detail_id, item_id
    FROM order_lines ANTI JOIN menu_items USING (item_id)
    UNION ALL
    SELECT 'payments', 'order_id', payment_id, order_id
    FROM payments ANTI JOIN food_orders USING (order_id)
)
SELECT * FROM orphans
