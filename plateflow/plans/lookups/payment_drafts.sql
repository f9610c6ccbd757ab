SELECT order_id, 'Cash' AS payment_method, 'pending' AS payment_status, total_amount AS amount
FROM food_orders
