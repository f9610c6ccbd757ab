SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_detail_id) AS line_number
FROM order_lines
