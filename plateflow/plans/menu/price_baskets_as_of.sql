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
            WHEN regexp_full_match(item_token, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(item_token AS BIGINT)
        END AS item_id,
        CASE
            WHEN regexp_full_match(quantity_token, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(quantity_token AS INTEGER)
        END AS quantity,
        item_token IS NOT NULL AND quantity_token IS NOT NULL AS paired
    FROM tokens
),
changes AS (
    SELECT item_id, requested_at AS valid_from, arg_max(price, request_id) AS price
    FROM admin_requests
    WHERE action = 'set_price' AND price IS NOT NULL AND requested_at IS NOT NULL
        AND item_id IN (SELECT item_id FROM menu_items)
    GROUP BY ALL
),
pairs AS (
    SELECT *
    FROM parsed
    JOIN menu_items USING (item_id)
    WHERE quantity > 0 AND requested_at IS NOT NULL
)
SELECT
    request_id,
    count(*) AS line_count,
    sum(quantity * CAST(coalesce(changes.price, pairs.price) AS DECIMAL(24, 2))) AS total_as_of,
    sum(quantity * CAST(pairs.price AS DECIMAL(24, 2))) AS total_stored
FROM pairs
ASOF LEFT JOIN changes ON pairs.item_id = changes.item_id AND requested_at >= valid_from
GROUP BY request_id
