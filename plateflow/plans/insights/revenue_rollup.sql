WITH sales AS (
    SELECT
        lower(rtrim(location, ' ')) AS location_key, restaurant_id,
        CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        order_id, customer_id, subtotal
    FROM order_lines
    JOIN food_orders USING (order_id)
    JOIN menu_items USING (item_id)
    JOIN restaurants USING (restaurant_id)
    WHERE quantity > 0 AND order_date IS NOT NULL AND lower(rtrim(status, ' ')) = 'completed'
)
SELECT
    CASE grouping(location_key, restaurant_id, order_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'restaurant' WHEN 3 THEN 'location' ELSE 'all'
    END AS level,
    location_key, restaurant_id, order_month,
    CAST(coalesce(sum(subtotal), 0) AS DECIMAL(20, 2)) AS revenue, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM sales
GROUP BY ROLLUP (location_key, restaurant_id, order_month)
HAVING count(*) > 0
