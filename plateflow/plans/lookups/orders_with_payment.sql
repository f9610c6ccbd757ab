WITH first_payments AS (
    SELECT * FROM payments QUALIFY payment_id = min(payment_id) OVER (PARTITION BY order_id)
)
SELECT food_orders.*, payment_method, payment_status, amount
FROM food_orders
LEFT JOIN first_payments USING (order_id)
