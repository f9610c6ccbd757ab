SELECT
    'payment_method' AS rule, payment_id AS row_key, 'payments' AS table_name,
    payment_method AS bad_value
FROM payments
WHERE lower(rtrim(payment_method, ' ')) NOT IN ('cash', 'card', 'jazzcash', 'easypaisa')
