SELECT order_lines.*, name AS item_name, price FROM order_lines JOIN menu_items USING (item_id)
