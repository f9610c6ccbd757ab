SELECT item_id, name, price FROM menu_items
