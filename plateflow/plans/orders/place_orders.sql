WITH lists AS (
    SELECT
        request_id, requested_at, customer_id,
        string_split(item_ids, ',') AS items, string_split(quantities, ',') AS counts
    FROM (SELECT DISTINCT * FROM basket_requests)
),
tokens AS (
    SELECT
        request_id, requested_at,
        CAST(unnest(range(1, greatest(len(items), len(counts)) + 1)) AS INTEGER) AS position,
        unnest(items) AS item_token, unnest(counts) AS quantity_token
    FROM lists
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN trim(item_token, ' ') = '' THEN 0
            WHEN regexp_full_match(item_token, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(item_token AS BIGINT)
        END AS item_id,
        CASE
            WHEN trim(quantity_token, ' ') = '' THEN 0
            WHEN regexp_full_match(quantity_token, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(quantity_token AS INTEGER)
        END AS quantity,
        item_token IS NOT NULL AND quantity_token IS NOT NULL AS paired
    FROM tokens
),
pairs AS (
    SELECT parsed.*, price, quantity * CAST(price AS DECIMAL(24, 2)) AS amount
    FROM parsed
    LEFT JOIN menu_items USING (item_id)
    WHERE paired
),
judged AS (
    SELECT
        request_id,
        customer_id,
        CASE
            WHEN (customer_id IN (SELECT customer_id FROM customers)) IS NOT TRUE
                THEN 'unknown_customer'
            WHEN bool_or(paired AND (item_id IS NULL OR quantity IS NULL)) THEN 'bad_token'
            WHEN min(quantity) < 1 THEN 'bad_quantity'
            WHEN bool_or(paired AND price IS NULL) THEN 'unknown_item'
            WHEN max(abs(amount)) > 99999999.99 OR abs(sum(amount)) > 99999999.99 THEN 'overflow'
        END AS reason,
        count(paired) AS line_count,
        TRY_CAST(coalesce(sum(amount), 0) AS DECIMAL(10, 2)) AS total_amount
    FROM lists
    LEFT JOIN pairs USING (request_id)
    GROUP BY request_id, customer_id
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
    request_id, a.order_id, judged.reason,
    CASE WHEN judged.reason IS NULL THEN 'Order placed successfully' END AS message,
    a.line_count, a.total_amount
FROM judged
LEFT JOIN accepted AS a USING (request_id)
