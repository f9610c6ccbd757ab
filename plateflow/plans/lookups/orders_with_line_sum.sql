SELECT
    order_id,
    total_amount,
    (
        SELECT CAST(sum(subtotal) AS DECIMAL(20, 2))
        FROM order_lines
        WHERE order_lines.order_id = food_orders.order_id
    ) AS line_sum
FROM food_orders
