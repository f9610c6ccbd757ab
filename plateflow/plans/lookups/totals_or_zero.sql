SELECT order_id, CAST(coalesce(total_amount, 0) AS DECIMAL(10, 2)) AS total_amount FROM food_orders
