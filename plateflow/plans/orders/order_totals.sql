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
)
SELECT order_id, customer_id, order_date, status, new_total AS total_amount
FROM food_orders
JOIN totals USING (order_id)
