SELECT
    'payment_status' AS rule, payment_id AS row_key, 'payments' AS table_name,
    payment_status AS bad_value
FROM payments
WHERE lower(rtrim(payment_status, ' ')) NOT IN ('pending', 'completed', 'failed')
