WITH texts (table_name, column_name, row_key, text, max_length) AS (
    SELECT 'restaurants', 'name', restaurant_id, name, 100
        FROM restaurants
    UNION ALL SELECT 'restaurants', 'location', restaurant_id, location, 200
        FROM restaurants
    UNION ALL SELECT 'restaurants', 'contact_number', restaurant_id, contact_number, 20
        FROM restaurants
    UNION ALL SELECT 'customers', 'name', customer_id, name, 100
        FROM customers
    UNION ALL SELECT 'customers', 'email', customer_id, email, 150
        FROM customers
    UNION ALL SELECT 'customers', 'phone', customer_id, phone, 20
        FROM customers
    UNION ALL SELECT 'customers', 'address', customer_id, address, 300
        FROM customers
    UNION ALL SELECT 'customers', 'password_hash', customer_id, password_hash, 256
        FROM customers
    UNION ALL SELECT 'menu_items', 'name', item_id, name, 100
        FROM menu_items
    UNION ALL SELECT 'menu_items', 'category', item_id, category, 50
        FROM menu_items
    UNION ALL SELECT 'food_orders', 'status', order_id, status, 50
        FROM food_orders
    UNION ALL SELECT 'payments', 'payment_method', payment_id, payment_method, 50
        FROM payments
    UNION ALL SELECT 'payments', 'payment_status', payment_id, payment_status, 50
        FROM payments
)
SELECT
    table_name, column_name, row_key,
    CAST(length(rtrim(text, ' ')) AS INTEGER) AS actual_length, max_length
FROM texts
WHERE actual_length > max_length
