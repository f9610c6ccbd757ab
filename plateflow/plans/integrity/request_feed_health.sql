WITH deliveries (feed, request_id, requested_at) AS (
    SELECT 'account_requests', request_id, requested_at FROM account_requests
    UNION ALL SELECT 'basket_requests', request_id, requested_at FROM basket_requests
    UNION ALL SELECT 'payment_requests', request_id, requested_at FROM payment_requests
    UNION ALL SELECT 'line_changes', request_id, requested_at FROM line_changes
    UNION ALL SELECT 'admin_requests', request_id, requested_at FROM admin_requests
    UNION ALL SELECT 'insert_requests', request_id, requested_at FROM insert_requests
),
arrived AS (
    SELECT *, max(requested_at) OVER (PARTITION BY feed ORDER BY request_id) AS newest
    FROM deliveries
)
SELECT
    feed,
    count(DISTINCT request_id) AS requests,
    count(*) - requests AS repeated_deliveries,
    count(DISTINCT request_id) FILTER (requested_at IS NULL) AS undated,
    count(DISTINCT request_id) FILTER (requested_at < newest) AS late,
    CAST(ceil(max(date_diff('microsecond', requested_at, newest)) / 1e6) AS BIGINT)
        AS max_lateness_seconds
FROM arrived
GROUP BY feed
