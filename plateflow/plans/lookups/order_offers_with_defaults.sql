WITH offers AS (
    SELECT DISTINCT
        request_id, table_name,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM insert_requests
    WHERE table_name = 'food_orders'
),
texts AS (
    SELECT
        request_id,
        doc,
        doc ->> 'customer_id' AS customer_id,
        if(json_exists(doc, '$.order_date'), doc ->> 'order_date', '2026-01-15 00:00:00')
            AS order_date,
        if(json_exists(doc, '$.status'), doc ->> 'status', 'pending')
            AS status,
        doc ->> 'total_amount' AS total_amount
    FROM offers
),
typed AS (
    SELECT
        request_id,
        CASE
            WHEN doc IS NULL
                OR NOT regexp_full_match(customer_id, '[+-]?[0-9]+')
                OR (customer_id IS NOT NULL AND TRY_CAST(customer_id AS BIGINT) IS NULL)
                OR NOT regexp_full_match(
                    order_date, '[0-9]{4}(-[0-9]{2}){2} [0-2][0-9](:[0-9]{2}){2}'
                )
                OR (order_date IS NOT NULL AND TRY_CAST(order_date AS TIMESTAMP) IS NULL)
                OR NOT regexp_full_match(
                    total_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                )
                THEN 'malformed'
            WHEN customer_id IS NULL OR status IS NULL
                THEN 'missing_value'
            WHEN total_amount IS NOT NULL AND TRY_CAST(total_amount AS DECIMAL(10, 2)) IS NULL
                THEN 'overflow'
            WHEN lower(rtrim(status, ' ')) NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
                THEN 'bad_domain'
        END AS row_fault,
        TRY_CAST(customer_id AS BIGINT) AS customer_id,
        TRY_CAST(order_date AS TIMESTAMP) AS order_date,
        status,
        TRY_CAST(total_amount AS DECIMAL(10, 2)) AS total_amount
    FROM texts
)
SELECT * EXCLUDE (row_fault) FROM typed WHERE row_fault IS NULL
