WITH changes AS (
    SELECT item_id, requested_at AS valid_from, arg_max(price, request_id) AS price
    FROM admin_requests
    WHERE action = 'set_price' AND price IS NOT NULL AND requested_at IS NOT NULL
        AND item_id IN (SELECT item_id FROM menu_items)
    GROUP BY ALL
),
versions AS (
    SELECT *
    FROM (SELECT * FROM changes UNION ALL SELECT item_id, NULL, price FROM menu_items)
    QUALIFY price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY item_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    item_id, CAST(row_number() OVER in_time AS INTEGER) AS version, price, valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY item_id ORDER BY valid_from NULLS FIRST)
