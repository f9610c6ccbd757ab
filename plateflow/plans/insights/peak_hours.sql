WITH hours AS (
    SELECT
        restaurant_id,
        CAST(isodow(order_date) AS INTEGER) AS weekday,
        CAST(hour(order_date) AS INTEGER) AS hour_of_day,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (lower(rtrim(status, ' ')) = 'cancelled') AS cancelled_count
    FROM food_orders
    JOIN order_lines USING (order_id)
    JOIN menu_items USING (item_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY restaurant_id) AS share FROM hours
