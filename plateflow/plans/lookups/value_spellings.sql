WITH spellings (column_name, spelling) AS (
    SELECT 'status', status FROM food_orders
    UNION ALL SELECT 'payment_method', payment_method FROM payments
    UNION ALL SELECT 'payment_status', payment_status FROM payments
)
SELECT column_name, spelling, count(*) AS row_count, lower(rtrim(spelling, ' ')) AS value_key
FROM spellings
GROUP BY ALL
