SELECT order_id, name AS customer_name, email, total_amount
FROM food_orders
JOIN customers USING (customer_id)
ANTI JOIN payments USING (order_id)
