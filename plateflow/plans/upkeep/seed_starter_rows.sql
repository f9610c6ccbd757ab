WITH base AS (
    SELECT
        (SELECT coalesce(max(restaurant_id), 0) FROM restaurants) AS restaurant,
        (SELECT coalesce(max(item_id), 0) FROM menu_items) AS item,
        (SELECT coalesce(max(customer_id), 0) FROM customers) AS customer,
        (SELECT coalesce(max(order_id), 0) FROM food_orders) AS header,
        (SELECT coalesce(max(order_detail_id), 0) FROM order_lines) AS line,
        (SELECT coalesce(max(payment_id), 0) FROM payments) AS payment
),
items AS (
    SELECT item_id, false AS seeded, restaurant_id, price FROM menu_items
    UNION ALL
    SELECT
        item + n, true, restaurant + (n + 4) // 5,
        [350, 300, 120, 40, 150, 650, 550, 80, 60, 120, 850, 1200][n]
    FROM base, range(1, 13) AS numbers(n)
),
all_lines AS (
    SELECT order_detail_id, false AS seeded, order_id, item_id, quantity, subtotal FROM order_lines
    UNION ALL
    SELECT line + n, true, header + [1, 1, 1, 2, 2][n], item + [1, 4, 3, 6, 9][n],
        [2, 4, 1, 1, 2][n], NULL
    FROM base, range(1, 6) AS numbers(n)
),
lines AS (
    SELECT
        order_detail_id, all_lines.seeded, order_id,
        coalesce(quantity * CAST(price AS DECIMAL(24, 2)), subtotal) AS amount
    FROM all_lines
    LEFT JOIN items USING (item_id)
),
headers AS (
    SELECT order_id, false AS seeded, customer_id FROM food_orders
    UNION ALL
    SELECT header + n, true, customer + n FROM base, range(1, 3) AS numbers(n)
),
totalled AS (
    SELECT
        order_id, headers.seeded, customer_id,
        CASE WHEN coalesce(max(abs(amount)), 0) < 100000000
            THEN TRY_CAST(coalesce(sum(amount), 0) AS DECIMAL(10, 2))
        END AS total
    FROM headers
    LEFT JOIN lines USING (order_id)
    GROUP BY ALL
),
listed(table_name, row_key, seeded, parent_key, amount) AS (
    SELECT 'menu_items', * FROM items
    UNION ALL SELECT 'order_lines', * FROM lines
    UNION ALL SELECT 'food_orders', * FROM totalled
    UNION ALL SELECT 'restaurants', restaurant_id, false, NULL, NULL FROM restaurants
    UNION ALL SELECT 'restaurants', restaurant + range, true, NULL, NULL FROM base, range(1, 4)
    UNION ALL SELECT 'customers', customer_id, false, NULL, NULL FROM customers
    UNION ALL SELECT 'customers', customer + range, true, NULL, NULL FROM base, range(1, 3)
    UNION ALL SELECT 'payments', payment_id, false, order_id, amount FROM payments
    UNION ALL
    SELECT 'payments', payment + row_number() OVER (ORDER BY order_id), true, order_id, total
    FROM base, totalled
    WHERE seeded AND total IS NOT NULL AND order_id NOT IN (SELECT order_id FROM payments)
)
SELECT * REPLACE (TRY_CAST(amount AS DECIMAL(10, 2)) AS amount) FROM listed
