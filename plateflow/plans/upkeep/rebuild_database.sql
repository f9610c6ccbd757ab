WITH priced AS (
    SELECT
        order_detail_id, order_id, item_id, quantity,
        CASE
            WHEN price IS NULL THEN subtotal
            ELSE TRY_CAST(quantity * CAST(price AS DECIMAL(24, 2)) AS DECIMAL(10, 2))
        END AS new_subtotal,
        subtotal AS old_subtotal,
        abs(quantity * CAST(price AS DECIMAL(24, 2))) > 99999999.99 AS overflow
    FROM order_lines
    LEFT JOIN menu_items USING (item_id)
),
totals AS (
    SELECT
        order_id,
        CASE
            WHEN bool_or(overflow) THEN NULL
            ELSE TRY_CAST(coalesce(sum(new_subtotal), 0) AS DECIMAL(10, 2))
        END AS new_total,
        count(order_detail_id) AS line_count,
        count(*) FILTER (new_subtotal IS DISTINCT FROM old_subtotal) AS lines_changed
    FROM food_orders
    LEFT JOIN priced USING (order_id)
    GROUP BY order_id
),
charged AS (
    SELECT new_total FROM payments JOIN totals USING (order_id) WHERE new_total IS NOT NULL
),
control (table_name, row_count, money) AS (
    SELECT 'restaurants', count(*), NULL FROM restaurants
    UNION ALL SELECT 'customers', count(*), NULL FROM customers
    UNION ALL SELECT 'menu_items', count(*), coalesce(sum(price), 0) FROM menu_items
    UNION ALL SELECT 'food_orders', count(*), coalesce(sum(new_total), 0) FROM totals
    UNION ALL SELECT 'order_lines', count(*), coalesce(sum(new_subtotal), 0) FROM priced
    UNION ALL SELECT 'payments', count(*), coalesce(sum(new_total), 0) FROM charged
)
SELECT table_name, row_count, CAST(money AS DECIMAL(20, 2)) AS money_sum FROM control
