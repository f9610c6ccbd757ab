WITH order_updates AS (
    SELECT
        order_id, arg_max(status, request_id) AS last_status, max(request_id) AS last_request,
        count(DISTINCT request_id) AS requests
    FROM admin_requests
    WHERE action = 'set_order_status'
        AND lower(rtrim(status, ' ')) IN ('pending', 'confirmed', 'completed', 'cancelled')
    GROUP BY order_id
)
SELECT
    order_id, status AS old_status, coalesce(last_status, status) AS new_status,
    coalesce(requests, 0) AS updates_applied
FROM food_orders
LEFT JOIN order_updates USING (order_id)
