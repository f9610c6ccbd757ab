WITH judged AS (
    SELECT DISTINCT
        restaurant_id,
        CASE
            WHEN restaurant_id NOT IN (SELECT restaurant_id FROM restaurants) THEN 'not_found'
            WHEN restaurant_id IN (
                SELECT restaurant_id FROM menu_items JOIN order_lines USING (item_id)
            ) THEN 'blocked'
            ELSE 'deleted'
        END AS outcome
    FROM admin_requests
    WHERE action = 'delete_restaurant' AND restaurant_id IS NOT NULL
)
SELECT
    restaurant_id, outcome,
    count(item_id) FILTER (outcome = 'deleted') AS items_removed
FROM judged
LEFT JOIN menu_items USING (restaurant_id)
GROUP BY ALL
