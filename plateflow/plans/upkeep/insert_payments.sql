WITH offers AS (
    SELECT DISTINCT
        request_id, table_name,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM insert_requests
    WHERE table_name = 'payments'
),
texts AS (
    SELECT
        request_id,
        doc,
        doc ->> 'order_id' AS order_id,
        doc ->> 'payment_method' AS payment_method,
        if(json_exists(doc, '$.payment_status'), doc ->> 'payment_status', 'pending')
            AS payment_status,
        doc ->> 'amount' AS amount,
        if(json_exists(doc, '$.payment_date'), doc ->> 'payment_date', '2026-01-15 00:00:00')
            AS payment_date
    FROM offers
),
typed AS (
    SELECT
        request_id,
        CASE
            WHEN doc IS NULL
                OR NOT regexp_full_match(order_id, '[+-]?[0-9]+')
                OR (order_id IS NOT NULL AND TRY_CAST(order_id AS BIGINT) IS NULL)
                OR NOT regexp_full_match(
                    amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                )
                OR NOT regexp_full_match(
                    payment_date, '[0-9]{4}(-[0-9]{2}){2} [0-2][0-9](:[0-9]{2}){2}'
                )
                OR (payment_date IS NOT NULL AND TRY_CAST(payment_date AS TIMESTAMP) IS NULL)
                THEN 'malformed'
            WHEN order_id IS NULL OR payment_status IS NULL OR amount IS NULL
                THEN 'missing_value'
            WHEN amount IS NOT NULL AND TRY_CAST(amount AS DECIMAL(10, 2)) IS NULL
                THEN 'overflow'
            WHEN lower(rtrim(payment_method, ' ')) NOT IN ('cash', 'card', 'jazzcash', 'easypaisa')
                OR lower(rtrim(payment_status, ' ')) NOT IN ('pending', 'completed', 'failed')
                THEN 'bad_domain'
        END AS row_fault,
        TRY_CAST(order_id AS BIGINT) AS order_id,
        payment_method,
        payment_status,
        TRY_CAST(amount AS DECIMAL(10, 2)) AS amount,
        TRY_CAST(payment_date AS TIMESTAMP) AS payment_date
    FROM texts
),
checked AS (
    SELECT
        typed.*,
        CASE
            WHEN row_fault IS NOT NULL THEN row_fault
            WHEN order_id NOT IN (SELECT order_id FROM food_orders)
                THEN 'no_such_order'
        END AS fault
    FROM typed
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
    request_id, judged.reason,
    a.payment_id, a.order_id, a.payment_method, a.payment_status, a.amount, a.payment_date
FROM judged
LEFT JOIN accepted AS a USING (request_id)
