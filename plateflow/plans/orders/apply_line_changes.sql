WITH sound AS (
    SELECT DISTINCT c.*
    FROM line_changes AS c
    JOIN food_orders USING (order_id)
    JOIN menu_items USING (item_id)
    WHERE quantity > 0 AND abs(quantity * CAST(price AS DECIMAL(24, 2))) <= 99999999.99
),
last_updates AS (
    SELECT *
    FROM sound
    WHERE op = 'update'
    QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY request_id DESC) = 1
),
merged AS (
    SELECT
        order_detail_id, coalesce(u.order_id, l.order_id) AS order_id,
        coalesce(u.item_id, l.item_id) AS item_id, coalesce(u.quantity, l.quantity) AS quantity,
        l.subtotal
    FROM order_lines AS l
    LEFT JOIN last_updates AS u USING (order_detail_id)
    ANTI JOIN (SELECT * FROM line_changes WHERE op = 'delete') USING (order_detail_id)
    UNION ALL
    SELECT
        (SELECT coalesce(max(order_detail_id), 0) FROM order_lines)
            + row_number() OVER (ORDER BY request_id),
        order_id, item_id, quantity, NULL
    FROM sound
    WHERE op = 'insert'
),
priced AS (
    SELECT
        order_detail_id, order_id, item_id, quantity,
        CASE
            WHEN price IS NULL THEN subtotal
            ELSE TRY_CAST(quantity * CAST(price AS DECIMAL(24, 2)) AS DECIMAL(10, 2))
        END AS new_subtotal,
        subtotal AS old_subtotal,
        abs(quantity * CAST(price AS DECIMAL(24, 2))) > 99999999.99 AS overflow
    FROM merged
    LEFT JOIN menu_items USING (item_id)
)
SELECT order_detail_id, order_id, item_id, quantity, new_subtotal AS subtotal FROM priced
