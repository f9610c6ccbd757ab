SELECT *
FROM payments
WHERE lower(rtrim(payment_method, ' ')) = 'card' AND lower(rtrim(payment_status, ' ')) = 'failed'
