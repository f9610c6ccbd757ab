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
windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTES, requested_at)
            - unnest([INTERVAL 0 MINUTES, INTERVAL 5 MINUTES]) AS window_start
    FROM attempts
)
SELECT
    email_key, window_start, count(*) - count(customer_id) AS failure_count,
    count(*) AS attempt_count
FROM windowed
GROUP BY ALL
HAVING failure_count >= 5
