SELECT * FROM menu_items
