SELECT order_id, count(order_detail_id) AS item_count
FROM food_orders
LEFT JOIN order_lines USING (order_id)
GROUP BY order_id
