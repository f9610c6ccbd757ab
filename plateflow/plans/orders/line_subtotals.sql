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
)
SELECT order_detail_id, order_id, item_id, quantity, new_subtotal AS subtotal FROM priced
