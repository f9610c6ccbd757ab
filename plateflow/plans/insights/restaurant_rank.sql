WITH RECURSIVE visits AS (
    SELECT order_id, customer_id, order_date, restaurant_id
    FROM food_orders
    JOIN order_lines USING (order_id)
    JOIN menu_items USING (item_id)
    JOIN restaurants USING (restaurant_id)
    WHERE order_date IS NOT NULL
    GROUP BY order_id, customer_id, order_date, restaurant_id
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, restaurant_id) = 1
),
switches AS (
    SELECT
        lag(restaurant_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS origin,
        restaurant_id AS target
    FROM visits
    QUALIFY origin <> target
),
shares AS (
    SELECT origin, target, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM switches
    GROUP BY origin, target
    UNION ALL
    SELECT restaurant_id, restaurant_id, 0 FROM restaurants
),
scores AS (
    SELECT
        restaurant_id, 1 / count(*) OVER () AS score, 0 AS step,
        restaurant_id NOT IN (SELECT origin FROM switches) AS is_dead_end
    FROM restaurants
    UNION ALL
    SELECT
        target,
        (0.15 + 0.85 * sum(sum(if(is_dead_end, score, 0))) OVER ()) / count(*) OVER ()
            + 0.85 * sum(score * share),
        step + 1,
        bool_or(is_dead_end)
    FROM scores
    JOIN shares ON origin = restaurant_id
    WHERE step < 20
    GROUP BY target, step
)
SELECT
    restaurant_id, score,
    (SELECT count(*) FROM switches WHERE target = restaurant_id) AS switches_in
FROM scores
WHERE step = 20
