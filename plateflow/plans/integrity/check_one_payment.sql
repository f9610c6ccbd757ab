SELECT
    payment_id, order_id, count(*) OVER alike AS payment_count,
    min(payment_id) OVER alike AS first_payment_id
FROM payments
WINDOW alike AS (PARTITION BY order_id)
QUALIFY payment_count > 1
