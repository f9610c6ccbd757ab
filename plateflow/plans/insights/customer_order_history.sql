SELECT
    order_id,
    customer_id,
    row_number() OVER in_time AS order_number,
    lag(order_id) OVER in_time AS previous_order_id,
    CAST(CAST(order_date AS DATE) - CAST(lag(order_date) OVER in_time AS DATE) AS INTEGER)
        AS days_since_previous,
    CAST(
        coalesce(sum(total_amount) FILTER (lower(rtrim(status, ' ')) = 'completed') OVER in_time, 0)
        AS DECIMAL(20, 2)
    ) AS spend_to_date
FROM food_orders
WHERE order_date IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY order_date, order_id)
