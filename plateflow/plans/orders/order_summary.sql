WITH first_payments AS (
    SELECT * FROM payments QUALIFY payment_id = min(payment_id) OVER (PARTITION BY order_id)
)
SELECT
    order_id, name AS customer_name, email, order_date, status, total_amount,
    payment_method, payment_status,
    (SELECT count(*) FROM order_lines AS l WHERE l.order_id = food_orders.order_id) AS item_count
FROM food_orders
JOIN customers USING (customer_id)
LEFT JOIN first_payments USING (order_id)
