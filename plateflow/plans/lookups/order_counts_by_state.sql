WITH first_payments AS (
    SELECT * FROM payments QUALIFY payment_id = min(payment_id) OVER (PARTITION BY order_id)
)
SELECT
    lower(rtrim(status, ' ')) AS status, lower(rtrim(payment_method, ' ')) AS payment_method,
    lower(rtrim(payment_status, ' ')) AS payment_status, count(*) AS order_count
FROM food_orders
LEFT JOIN first_payments USING (order_id)
GROUP BY ALL
