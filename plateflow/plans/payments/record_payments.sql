WITH checked AS (
    SELECT DISTINCT
        request_id, r.order_id, payment_method,
        coalesce(payment_status, 'pending') AS payment_status, total_amount AS amount,
        TIMESTAMP '2026-01-15 00:00:00' AS payment_date,
        CASE
            WHEN o.order_id IS NULL THEN 'no_such_order'
            WHEN total_amount IS NULL THEN 'missing_value'
            WHEN lower(rtrim(payment_method, ' ')) NOT IN ('cash', 'card', 'jazzcash', 'easypaisa')
                OR lower(rtrim(r.payment_status, ' ')) NOT IN ('pending', 'completed', 'failed')
                THEN 'bad_domain'
        END AS fault
    FROM payment_requests AS r
    LEFT JOIN food_orders AS o USING (order_id)
),
judged AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN order_id IN (SELECT order_id FROM payments)
                OR request_id > min(request_id) OVER (PARTITION BY order_id, fault)
                THEN 'duplicate_payment'
        END AS reason
    FROM checked
),
accepted AS (
    SELECT
        *,
        (SELECT coalesce(max(payment_id), 0) FROM payments)
            + row_number() OVER (ORDER BY request_id) AS payment_id
    FROM judged
    WHERE reason IS NULL
)
SELECT
    request_id, judged.order_id, judged.reason, a.payment_id, a.payment_method, a.payment_status,
    a.amount, a.payment_date
FROM judged
LEFT JOIN accepted AS a USING (request_id)
