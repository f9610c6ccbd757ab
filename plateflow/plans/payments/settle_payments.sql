WITH first_payments AS (
    SELECT * FROM payments QUALIFY payment_id = min(payment_id) OVER (PARTITION BY order_id)
),
payment_updates AS (
    SELECT
        order_id, arg_max(status, request_id) AS last_status, max(request_id) AS last_request,
        count(DISTINCT request_id) AS requests
    FROM admin_requests
    WHERE action = 'set_payment_status'
        AND lower(rtrim(status, ' ')) IN ('pending', 'completed', 'failed')
    GROUP BY order_id
),
settled AS (
    SELECT payment_id, last_status, last_request
    FROM first_payments
    JOIN payment_updates USING (order_id)
)
SELECT
    payment_id, order_id, amount, payment_status AS old_status,
    coalesce(last_status, payment_status) AS new_status, last_request AS applied_request_id
FROM payments
LEFT JOIN settled USING (payment_id)
