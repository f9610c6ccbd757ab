WITH judged AS (
    SELECT DISTINCT
        order_id,
        CASE
            WHEN order_id NOT IN (SELECT order_id FROM food_orders) THEN 'not_found'
            WHEN order_id IN (
                SELECT order_id FROM payments
            ) THEN 'blocked'
            ELSE 'deleted'
        END AS outcome
    FROM admin_requests
    WHERE action = 'delete_order' AND order_id IS NOT NULL
)
SELECT
    order_id, outcome,
    count(order_detail_id) FILTER (outcome = 'deleted') AS lines_removed
FROM judged
LEFT JOIN order_lines USING (order_id)
GROUP BY ALL
