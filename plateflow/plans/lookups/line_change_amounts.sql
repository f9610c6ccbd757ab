SELECT DISTINCT
    request_id, quantity, price,
    TRY_CAST(quantity * CAST(price AS DECIMAL(24, 2)) AS DECIMAL(10, 2)) AS subtotal,
    coalesce(abs(quantity * CAST(price AS DECIMAL(24, 2))) > 99999999.99, false) AS overflow
FROM line_changes
LEFT JOIN menu_items USING (item_id)
