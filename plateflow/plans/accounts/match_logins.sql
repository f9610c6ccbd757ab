WITH logins AS (
    SELECT DISTINCT
        request_id, requested_at, lower(rtrim(left(email, 150), ' ')) AS email_key,
        left(password, 256) AS password
    FROM account_requests
    WHERE action = 'login'
)
SELECT request_id, customer_id, name, email, phone, address
FROM logins
JOIN customers ON lower(rtrim(email, ' ')) = email_key AND password_hash = password
