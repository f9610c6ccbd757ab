SELECT
    'order_status' AS rule, order_id AS row_key, 'food_orders' AS table_name,
    status AS bad_value
FROM food_orders
WHERE lower(rtrim(status, ' ')) NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
UNION ALL
SELECT
    'payment_method' AS rule, payment_id AS row_key, 'payments' AS table_name,
    payment_method AS bad_value
FROM payments
WHERE lower(rtrim(payment_method, ' ')) NOT IN ('cash', 'card', 'jazzcash', 'easypaisa')
UNION ALL
SELECT
    'payment_status' AS rule, payment_id AS row_key, 'payments' AS table_name,
    payment_status AS bad_value
FROM payments
WHERE lower(rtrim(payment_status, ' ')) NOT IN ('pending', 'completed', 'failed')
UNION ALL
SELECT
    'quantity' AS rule, order_detail_id AS row_key, 'order_lines' AS table_name,
    CAST(quantity AS VARCHAR) AS bad_value
FROM order_lines
WHERE quantity < 1
