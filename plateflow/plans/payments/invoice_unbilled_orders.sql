SELECT
    (SELECT coalesce(max(payment_id), 0) FROM payments)
        + row_number() OVER (ORDER BY order_id) AS payment_id,
    order_id, CAST(NULL AS VARCHAR) AS payment_method, 'pending' AS payment_status,
    total_amount AS amount, TIMESTAMP '2026-01-15 00:00:00' AS payment_date
FROM food_orders
ANTI JOIN payments USING (order_id)
WHERE lower(rtrim(status, ' ')) IN ('confirmed', 'completed') AND total_amount IS NOT NULL
