WITH complete AS (
    SELECT DISTINCT request_id, requested_at, lower(rtrim(left(email, 150), ' ')) AS email_key
    FROM account_requests
    WHERE action = 'register' AND name IS NOT NULL AND email IS NOT NULL AND password IS NOT NULL
),
signups AS (
    SELECT request_id, requested_at
    FROM complete
    WHERE email_key NOT IN (SELECT lower(rtrim(email, ' ')) FROM customers)
    QUALIFY request_id = min(request_id) OVER (PARTITION BY email_key) AND requested_at IS NOT NULL
),
followed AS (
    SELECT
        s.request_id,
        CAST(s.requested_at AS DATE) AS signup_day,
        min(epoch_us(b.requested_at) - epoch_us(s.requested_at)) / 1e6 AS wait,
        count(p.request_id) > 0 AS paid
    FROM signups AS s
    LEFT JOIN newcomer_baskets AS b
        ON b.account_request_id = s.request_id AND b.requested_at >= s.requested_at
    LEFT JOIN basket_payments AS p
        ON p.basket_request_id = b.request_id AND p.requested_at >= b.requested_at
        AND lower(rtrim(p.payment_status, ' ')) = 'completed'
    GROUP BY ALL
)
SELECT
    signup_day, count(*) AS signups, count(wait) AS with_basket,
    count(*) FILTER (paid) AS with_payment, median(wait) AS median_seconds
FROM followed
GROUP BY ALL
