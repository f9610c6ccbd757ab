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
)
SELECT request_id, position, item_token FROM tokens WHERE item_token IS NOT NULL
