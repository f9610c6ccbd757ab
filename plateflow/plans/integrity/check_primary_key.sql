WITH keys (table_name, all_keys) AS (
    SELECT 'restaurants', list(restaurant_id) FROM restaurants
    UNION ALL SELECT 'customers', list(customer_id) FROM customers
    UNION ALL SELECT 'menu_items', list(item_id) FROM menu_items
    UNION ALL SELECT 'food_orders', list(order_id) FROM food_orders
    UNION ALL SELECT 'order_lines', list(order_detail_id) FROM order_lines
    UNION ALL SELECT 'payments', list(payment_id) FROM payments
    UNION ALL SELECT 'account_requests', list(request_id) FROM account_requests
    UNION ALL SELECT 'basket_requests', list(request_id) FROM basket_requests
    UNION ALL SELECT 'payment_requests', list(request_id) FROM payment_requests
    UNION ALL SELECT 'line_changes', list(request_id) FROM line_changes
    UNION ALL SELECT 'admin_requests', list(request_id) FROM admin_requests
    UNION ALL SELECT 'insert_requests', list(request_id) FROM insert_requests
),
copies AS (
    SELECT table_name, key, count(*) AS copies
    FROM (SELECT table_name, unnest(all_keys) AS key FROM keys)
    GROUP BY ALL
)
SELECT
    table_name,
    CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
    CAST(coalesce(sum(copies) FILTER (key IS NULL), 0) AS BIGINT) AS null_keys,
    count(key) FILTER (copies > 1) AS repeated_keys,
    row_count - null_keys - count(key) AS surplus_rows,
    max(key) AS last_key
FROM keys
LEFT JOIN copies USING (table_name)
GROUP BY table_name
