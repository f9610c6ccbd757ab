WITH registrations AS (
    SELECT DISTINCT
        request_id, left(name, 100) AS name, left(email, 150) AS email, left(phone, 20) AS phone,
        left(address, 300) AS address, left(password, 256) AS password,
        lower(rtrim(left(email, 150), ' ')) AS email_key
    FROM account_requests
    WHERE action = 'register'
)
SELECT request_id, name, email, phone, address FROM registrations
