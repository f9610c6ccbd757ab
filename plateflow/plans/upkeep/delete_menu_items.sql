WITH judged AS (
    SELECT DISTINCT
        item_id,
        CASE
            WHEN item_id NOT IN (SELECT item_id FROM menu_items) THEN 'not_found'
            WHEN item_id IN (
                SELECT item_id FROM order_lines
            ) THEN 'blocked'
            ELSE 'deleted'
        END AS outcome
    FROM admin_requests
    WHERE action = 'delete_item' AND item_id IS NOT NULL
)
SELECT
    item_id, outcome,
    count(order_detail_id) FILTER (outcome = 'blocked') AS blocking_lines
FROM judged
LEFT JOIN order_lines USING (item_id)
GROUP BY ALL
