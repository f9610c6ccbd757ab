SELECT
    'order_status' AS rule, order_id AS row_key, 'food_orders' AS table_name,
    status AS bad_value
FROM food_orders
WHERE lower(rtrim(status, ' ')) NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
