WITH registrations AS (
    SELECT DISTINCT
        request_id, left(name, 100) AS name, left(email, 150) AS email, left(phone, 20) AS phone,
        left(address, 300) AS address, left(password, 256) AS password,
        lower(rtrim(left(email, 150), ' ')) AS email_key
    FROM account_requests
    WHERE action = 'register'
),
first_claims AS (
    SELECT *
    FROM registrations
    WHERE name IS NOT NULL AND email IS NOT NULL AND password IS NOT NULL
        AND email_key NOT IN (SELECT lower(rtrim(email, ' ')) FROM customers)
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY request_id) = 1
),
opened AS (
    SELECT
        *,
        (SELECT coalesce(max(customer_id), 0) FROM customers)
            + row_number() OVER (ORDER BY request_id) AS customer_id
    FROM first_claims
),
logins AS (
    SELECT DISTINCT
        request_id, requested_at, lower(rtrim(left(email, 150), ' ')) AS email_key,
        left(password, 256) AS password
    FROM account_requests
    WHERE action = 'login'
),
accounts AS (
    SELECT customer_id, email_key, password, request_id AS opened_by FROM opened
    UNION ALL
    SELECT customer_id, lower(rtrim(email, ' ')), password_hash, NULL FROM customers
)
SELECT
    l.request_id,
    CASE
        WHEN bool_or(a.password = l.password) THEN 'success'
        WHEN count(a.customer_id) > 0 THEN 'wrong_password'
        ELSE 'unknown_email'
    END AS outcome,
    min(a.customer_id) FILTER (a.password = l.password) AS customer_id
FROM logins AS l
LEFT JOIN accounts AS a
    ON a.email_key = l.email_key AND coalesce(a.opened_by < l.request_id, true)
GROUP BY l.request_id
