WITH last_prices AS (
    SELECT item_id, arg_max(price, request_id) AS new_price, max(request_id) AS priced_by
    FROM admin_requests
    WHERE action = 'set_price' AND price IS NOT NULL
    GROUP BY item_id
),
first_payments AS (
    SELECT * FROM payments QUALIFY payment_id = min(payment_id) OVER (PARTITION BY order_id)
),
totals AS (
    SELECT
        order_id,
        sum(quantity * CAST(price AS DECIMAL(24, 2))) AS total_before,
        sum(quantity * CAST(coalesce(new_price, price) AS DECIMAL(24, 2))) AS total_after
    FROM food_orders
    JOIN order_lines USING (order_id)
    JOIN menu_items USING (item_id)
    LEFT JOIN last_prices USING (item_id)
    GROUP BY order_id
)
SELECT totals.*, total_after - total_before AS difference, amount AS payment_amount
FROM totals
LEFT JOIN first_payments USING (order_id)
WHERE total_after <> total_before
