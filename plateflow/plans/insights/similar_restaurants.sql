WITH visits AS (
    SELECT DISTINCT restaurant_id, customer_id
    FROM food_orders
    JOIN order_lines USING (order_id)
    JOIN menu_items USING (item_id)
),
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS size FROM visits
)
SELECT
    a.restaurant_id AS restaurant_a, b.restaurant_id AS restaurant_b,
    count(*) / (a.size + b.size - count(*)) AS similarity,
    a.size AS customers_a, b.size AS customers_b
FROM audiences AS a
JOIN audiences AS b ON a.customer_id = b.customer_id AND a.restaurant_id < b.restaurant_id
GROUP BY a.restaurant_id, b.restaurant_id, a.size, b.size
HAVING similarity >= 0.2
