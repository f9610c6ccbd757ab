WITH audited AS (
    SELECT
        order_id,
        total_amount AS stored_total,
        CAST(coalesce(sum(subtotal), 0) AS DECIMAL(20, 2)) AS line_sum,
        count(price) FILTER (
            subtotal IS DISTINCT FROM quantity * CAST(price AS DECIMAL(24, 2))
        ) AS stale_lines
    FROM food_orders
    LEFT JOIN order_lines USING (order_id)
    LEFT JOIN menu_items USING (item_id)
    GROUP BY order_id, total_amount
)
SELECT
    order_id,
    CASE
        WHEN stored_total IS NULL THEN 'no_total'
        WHEN stored_total <> line_sum THEN 'sum_mismatch'
        WHEN stale_lines > 0 THEN 'stale_prices'
    END AS finding,
    stored_total, line_sum, stale_lines
FROM audited
WHERE finding IS NOT NULL
