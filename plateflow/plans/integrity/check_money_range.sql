WITH offers AS (
    SELECT DISTINCT
        request_id, table_name,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM insert_requests
),
amounts AS (
    SELECT request_id, table_name, column_name, doc ->> ('$.' || column_name) AS text
    FROM offers
    JOIN (
        VALUES
            ('menu_items', 'price'), ('food_orders', 'total_amount'),
            ('order_lines', 'subtotal'), ('payments', 'amount')
    ) AS money (table_name, column_name) USING (table_name)
)
SELECT
    request_id,
    table_name,
    column_name,
    CASE
        WHEN NOT regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN 'not_a_number'
        WHEN TRY_CAST(text AS DECIMAL(10, 2)) IS NULL THEN 'out_of_range'
    END AS problem
FROM amounts
WHERE text IS NOT NULL AND problem IS NOT NULL
