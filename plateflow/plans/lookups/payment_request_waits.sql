SELECT DISTINCT
    request_id,
    TIMESTAMP '2026-01-15 00:00:00' AS payment_date,
    CAST(floor(date_diff('microsecond', requested_at, payment_date) / 1e6) AS BIGINT)
        AS waited_seconds
FROM payment_requests
