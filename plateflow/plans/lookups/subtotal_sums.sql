SELECT order_id, CAST(sum(subtotal) AS DECIMAL(20, 2)) AS line_sum FROM order_lines GROUP BY ALL
