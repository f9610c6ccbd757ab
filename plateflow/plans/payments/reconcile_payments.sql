WITH paid AS (
    SELECT
        order_id,
        CAST(sum(amount) FILTER (lower(rtrim(payment_status, ' ')) = 'completed') AS DECIMAL(20, 2))
            AS paid_amount
    FROM payments
    GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN food_orders.order_id IS NULL THEN 'unknown_order'
        WHEN lower(rtrim(status, ' ')) = 'cancelled' AND paid_amount IS NOT NULL
            THEN 'paid_but_cancelled'
        WHEN lower(rtrim(status, ' ')) = 'completed' AND paid_amount IS NULL THEN 'completed_unpaid'
        WHEN total_amount IS NULL AND paid_amount IS NOT NULL THEN 'no_total'
        WHEN paid_amount > total_amount THEN 'overpaid'
        WHEN paid_amount < total_amount THEN 'underpaid'
    END AS finding,
    total_amount,
    paid_amount,
    CAST(paid_amount - total_amount AS DECIMAL(20, 2)) AS difference
FROM food_orders
FULL JOIN paid USING (order_id)
WHERE finding IS NOT NULL
