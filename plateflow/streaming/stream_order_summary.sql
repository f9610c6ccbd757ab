WITH first_payments AS (
    SELECT * FROM payments QUALIFY payment_id = min(payment_id) OVER (PARTITION BY order_id)
),
order_updates AS (
    SELECT
        order_id, arg_max(status, request_id) AS last_status, max(request_id) AS last_request,
        count(DISTINCT request_id) AS requests
    FROM admin_requests
    WHERE action = 'set_order_status'
        AND lower(rtrim(status, ' ')) IN ('pending', 'confirmed', 'completed', 'cancelled')
    GROUP BY order_id
),
payment_updates AS (
    SELECT
        order_id, arg_max(status, request_id) AS last_status, max(request_id) AS last_request,
        count(DISTINCT request_id) AS requests
    FROM admin_requests
    WHERE action = 'set_payment_status'
        AND lower(rtrim(status, ' ')) IN ('pending', 'completed', 'failed')
    GROUP BY order_id
)
SELECT
    o.order_id, name AS customer_name, email, order_date,
    coalesce(ou.last_status, o.status) AS status, total_amount, payment_method,
    coalesce(pu.last_status, p.payment_status) AS payment_status,
    (SELECT count(*) FROM order_lines AS l WHERE l.order_id = o.order_id) AS item_count
FROM food_orders AS o
JOIN customers USING (customer_id)
LEFT JOIN first_payments AS p ON p.order_id = o.order_id
LEFT JOIN order_updates AS ou ON ou.order_id = o.order_id
LEFT JOIN payment_updates AS pu ON pu.order_id = p.order_id
