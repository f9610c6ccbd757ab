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
),
failures AS (
    SELECT
        *,
        requested_at - INTERVAL 300 SECONDS > lag(requested_at)
            OVER (PARTITION BY email_key ORDER BY requested_at, request_id) AS breaks
    FROM attempts
    WHERE customer_id IS NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (breaks)
            OVER (PARTITION BY email_key ORDER BY requested_at, request_id) AS burst
    FROM failures
),
bursts AS (
    SELECT
        email_key, min(requested_at) AS first_failure, max(requested_at) AS last_failure,
        count(*) AS failure_count
    FROM numbered
    GROUP BY email_key, burst
    HAVING count(*) >= 5
)
SELECT
    *,
    EXISTS (
        SELECT 1
        FROM attempts AS a
        WHERE a.email_key = bursts.email_key AND a.customer_id IS NOT NULL
            AND a.requested_at BETWEEN first_failure AND last_failure + INTERVAL 300 SECONDS
    ) AS got_in
FROM bursts
