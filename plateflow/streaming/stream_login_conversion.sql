WITH logins AS (
    SELECT DISTINCT
        request_id, requested_at, lower(rtrim(left(email, 150), ' ')) AS email_key,
        left(password, 256) AS password
    FROM account_requests
    WHERE action = 'login'
),
attempts AS (
    SELECT request_id, requested_at, email_key, min(customer_id) AS customer_id
    FROM logins
    LEFT JOIN customers ON lower(rtrim(email, ' ')) = email_key AND password_hash = password
    WHERE requested_at IS NOT NULL AND email_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    a.request_id AS login_request_id, customer_id, a.requested_at AS login_at,
    b.request_id AS basket_request_id, b.requested_at AS basket_at
FROM attempts AS a
JOIN basket_requests AS b USING (customer_id)
WHERE b.requested_at BETWEEN a.requested_at AND a.requested_at + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY b.requested_at, b.request_id) = 1
