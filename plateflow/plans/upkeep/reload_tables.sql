WITH control (table_name, row_count, money) AS (
    SELECT 'restaurants', count(*), NULL FROM restaurants
    UNION ALL SELECT 'customers', count(*), NULL FROM customers
    UNION ALL SELECT 'menu_items', count(*), coalesce(sum(price), 0) FROM menu_items
    UNION ALL SELECT 'food_orders', count(*), coalesce(sum(total_amount), 0) FROM food_orders
    UNION ALL SELECT 'order_lines', count(*), coalesce(sum(subtotal), 0) FROM order_lines
    UNION ALL SELECT 'payments', count(*), coalesce(sum(amount), 0) FROM payments
)
SELECT table_name, row_count, CAST(money AS DECIMAL(20, 2)) AS money_sum FROM control
