WITH paid AS (
    SELECT
        order_id,
        CAST(sum(amount) FILTER (lower(rtrim(payment_status, ' ')) = 'completed') AS DECIMAL(20, 2))
            AS paid_amount
    FROM payments
    GROUP BY order_id
),
owing AS (
    SELECT
        customer_id, total_amount - coalesce(paid_amount, 0) AS balance,
        DATE '2026-01-15' - CAST(order_date AS DATE) AS age
    FROM food_orders
    LEFT JOIN paid USING (order_id)
    WHERE lower(rtrim(status, ' ')) IN ('confirmed', 'completed') AND balance > 0
)
SELECT
    customer_id,
    count(*) AS order_count,
    CAST(sum(balance) AS DECIMAL(20, 2)) AS balance_due,
    CAST(coalesce(sum(balance) FILTER (age <= 30), 0) AS DECIMAL(20, 2)) AS due_30,
    CAST(coalesce(sum(balance) FILTER (age BETWEEN 31 AND 90), 0) AS DECIMAL(20, 2)) AS due_90,
    CAST(coalesce(sum(balance) FILTER (age > 90), 0) AS DECIMAL(20, 2)) AS due_older,
    CAST(coalesce(sum(balance) FILTER (age IS NULL), 0) AS DECIMAL(20, 2)) AS due_undated
FROM owing
GROUP BY customer_id
