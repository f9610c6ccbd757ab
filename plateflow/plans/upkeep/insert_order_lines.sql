WITH offers AS (
    SELECT DISTINCT
        request_id, table_name,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM insert_requests
    WHERE table_name = 'order_lines'
),
texts AS (
    SELECT
        request_id,
        doc,
        doc ->> 'order_id' AS order_id,
        doc ->> 'item_id' AS item_id,
        doc ->> 'quantity' AS quantity
    FROM offers
),
typed AS (
    SELECT
        request_id,
        CASE
            WHEN doc IS NULL
                OR NOT regexp_full_match(order_id, '[+-]?[0-9]+')
                OR (order_id IS NOT NULL AND TRY_CAST(order_id AS BIGINT) IS NULL)
                OR NOT regexp_full_match(item_id, '[+-]?[0-9]+')
                OR (item_id IS NOT NULL AND TRY_CAST(item_id AS BIGINT) IS NULL)
                OR NOT regexp_full_match(quantity, '[+-]?[0-9]+')
                OR (quantity IS NOT NULL AND TRY_CAST(quantity AS INTEGER) IS NULL)
                THEN 'malformed'
            WHEN order_id IS NULL OR item_id IS NULL OR quantity IS NULL
                THEN 'missing_value'
        END AS row_fault,
        TRY_CAST(order_id AS BIGINT) AS order_id,
        TRY_CAST(item_id AS BIGINT) AS item_id,
        TRY_CAST(quantity AS INTEGER) AS quantity
    FROM texts
),
judged AS (
    SELECT
        typed.*,
        TRY_CAST(quantity * CAST(price AS DECIMAL(24, 2)) AS DECIMAL(10, 2)) AS subtotal,
        CASE
            WHEN row_fault IS NOT NULL THEN row_fault
            WHEN quantity < 1
                THEN 'bad_quantity'
            WHEN order_id NOT IN (SELECT order_id FROM food_orders)
                THEN 'unknown_order'
            WHEN price IS NULL
                THEN 'unknown_item'
            WHEN subtotal IS NULL
                THEN 'overflow'
        END AS reason
    FROM typed
    LEFT JOIN menu_items USING (item_id)
),
accepted AS (
    SELECT
        *,
        (SELECT coalesce(max(order_detail_id), 0) FROM order_lines)
            + row_number() OVER (ORDER BY request_id) AS order_detail_id
    FROM judged
    WHERE reason IS NULL
)
SELECT
    request_id, judged.reason,
    a.order_detail_id, a.order_id, a.item_id, a.quantity, a.subtotal
FROM judged
LEFT JOIN accepted AS a USING (request_id)
