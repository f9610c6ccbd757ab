WITH spellings (column_name, spelling) AS (
    SELECT 'status', status FROM food_orders
    UNION ALL SELECT 'payment_method', payment_method FROM payments
    UNION ALL SELECT 'payment_status', payment_status FROM payments
),
allowed (column_name, allowed_value) AS (
    SELECT 'status', unnest(['pending', 'confirmed', 'completed', 'cancelled'])
    UNION ALL SELECT 'payment_method', unnest(['Cash', 'Card', 'JazzCash', 'EasyPaisa'])
    UNION ALL SELECT 'payment_status', unnest(['pending', 'completed', 'failed'])
)
SELECT a.column_name, allowed_value, count(spelling) AS row_count
FROM allowed AS a
LEFT JOIN spellings AS s
    ON s.column_name = a.column_name AND lower(rtrim(spelling, ' ')) = lower(allowed_value)
GROUP BY ALL
