WITH offers AS (
    SELECT DISTINCT
        request_id, table_name,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM insert_requests
),
required (table_name, column_name) AS (
    SELECT 'restaurants', unnest(['name', 'location'])
    UNION ALL SELECT 'customers', unnest(['name', 'email', 'password_hash'])
    UNION ALL SELECT 'menu_items', unnest(['restaurant_id', 'name', 'price'])
    UNION ALL SELECT 'food_orders', unnest(['customer_id', 'status'])
    UNION ALL SELECT 'order_lines', unnest(['order_id', 'item_id', 'quantity'])
    UNION ALL SELECT 'payments', unnest(['order_id', 'payment_status', 'amount'])
)
SELECT
    request_id,
    column_name,
    table_name,
    CASE
        WHEN json_type(doc, '$.' || column_name) = 'NULL' THEN 'explicit_null'
        WHEN NOT json_exists(doc, '$.' || column_name)
            AND column_name NOT IN ('status', 'payment_status') THEN 'omitted'
    END AS problem
FROM offers
JOIN required USING (table_name)
WHERE problem IS NOT NULL
