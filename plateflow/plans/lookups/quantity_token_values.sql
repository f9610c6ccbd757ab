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
)
SELECT quantity_token, count(*) AS token_count, quantity
FROM parsed
WHERE quantity_token IS NOT NULL
GROUP BY ALL
