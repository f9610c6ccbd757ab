WITH updates AS (
    SELECT DISTINCT
        request_id, requested_at, order_id, lower(rtrim(r.status, ' ')) AS to_status,
        lower(rtrim(o.status, ' ')) AS stored_status
    FROM admin_requests AS r
    JOIN food_orders AS o USING (order_id)
    WHERE action = 'set_order_status' AND requested_at IS NOT NULL
        AND to_status IN ('pending', 'confirmed', 'completed', 'cancelled')
),
moves AS (
    SELECT
        order_id, coalesce(lag(to_status) OVER in_time, stored_status) AS from_status, to_status,
        date_diff('microsecond', lag(requested_at) OVER in_time, requested_at) / 1e6 AS seconds
    FROM updates
    WINDOW in_time AS (PARTITION BY order_id ORDER BY requested_at, request_id)
)
SELECT
    from_status, to_status, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
    avg(seconds) AS mean_seconds
FROM moves
GROUP BY ALL
