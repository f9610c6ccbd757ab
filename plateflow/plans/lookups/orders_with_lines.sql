SELECT order_id, customer_id, order_detail_id, item_id, quantity, subtotal
FROM food_orders
LEFT JOIN order_lines USING (order_id)
