WITH dated AS (
    SELECT CAST(order_date AS DATE) AS order_day, lower(rtrim(status, ' ')) AS status, total_amount
    FROM food_orders
    WHERE order_date IS NOT NULL
),
calendar AS (
    SELECT
        CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE)
            AS order_day
    FROM dated
),
days AS (
    SELECT
        order_day,
        count(status) AS order_count,
        count(*) FILTER (status = 'completed') AS completed_count,
        count(*) FILTER (status = 'cancelled') AS cancelled_count,
        CAST(coalesce(sum(total_amount) FILTER (status = 'completed'), 0) AS DECIMAL(20, 2))
            AS revenue
    FROM calendar
    LEFT JOIN dated USING (order_day)
    GROUP BY order_day
)
SELECT
    *,
    CAST(sum(revenue) OVER (ORDER BY order_day ROWS 6 PRECEDING) AS DECIMAL(20, 2)) AS revenue_7d,
    CAST(sum(revenue) OVER (ORDER BY order_day) AS DECIMAL(20, 2)) AS revenue_to_date
FROM days
