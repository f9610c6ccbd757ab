WITH judged AS (
    SELECT DISTINCT
        request_id,
        customer_id,
        CASE
            WHEN customer_id IS NULL THEN 'missing_value'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
        END AS reason,
        TIMESTAMP '2026-01-15 00:00:00' AS order_date,
        'pending' AS status
    FROM basket_requests
),
accepted AS (
    SELECT
        *,
        (SELECT coalesce(max(order_id), 0) FROM food_orders)
            + row_number() OVER (ORDER BY request_id) AS order_id
    FROM judged
    WHERE reason IS NULL
)
SELECT
    request_id, judged.reason, a.order_id, a.customer_id, a.order_date, a.status,
    CAST(NULL AS DECIMAL(10, 2)) AS total_amount
FROM judged
LEFT JOIN accepted AS a USING (request_id)
