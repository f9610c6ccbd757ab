WITH entries AS (
    SELECT order_date AS booked_at, total_amount AS amount, true AS is_order FROM food_orders
    UNION ALL
    SELECT payment_date, amount, false FROM payments
)
SELECT
    CAST(date_trunc('month', booked_at) AS DATE) AS month,
    CAST(sum(amount) FILTER (is_order) AS DECIMAL(20, 2)) AS billed,
    CAST(sum(amount) FILTER (NOT is_order) AS DECIMAL(20, 2)) AS charged
FROM entries
WHERE booked_at IS NOT NULL
GROUP BY month
HAVING count(DISTINCT is_order) = 2
