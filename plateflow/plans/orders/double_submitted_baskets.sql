WITH baskets AS (
    SELECT DISTINCT * FROM basket_requests WHERE COLUMNS(*) IS NOT NULL
),
marked AS (
    SELECT *, requested_at - INTERVAL 120 SECONDS > lag(requested_at) OVER alike AS breaks
    FROM baskets
    WINDOW alike AS (
        PARTITION BY customer_id, item_ids, quantities ORDER BY requested_at, request_id
    )
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER alike AS run
    FROM marked
    WINDOW alike AS (
        PARTITION BY customer_id, item_ids, quantities ORDER BY requested_at, request_id
    )
)
SELECT
    request_id, customer_id, first_value(request_id) OVER in_run AS first_request_id,
    row_number() OVER in_run - 1 AS repeat_number
FROM numbered
WINDOW in_run AS (
    PARTITION BY customer_id, item_ids, quantities, run ORDER BY requested_at, request_id
)
QUALIFY repeat_number > 0
