WITH judged AS (
    SELECT DISTINCT
        customer_id,
        CASE
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'not_found'
            WHEN customer_id IN (
                SELECT customer_id FROM food_orders
            ) THEN 'blocked'
            ELSE 'deleted'
        END AS outcome
    FROM admin_requests
    WHERE action = 'delete_customer' AND customer_id IS NOT NULL
)
SELECT
    customer_id, outcome,
    count(order_id) FILTER (outcome = 'blocked') AS blocking_orders
FROM judged
LEFT JOIN food_orders USING (customer_id)
GROUP BY ALL
