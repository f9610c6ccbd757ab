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
)
SELECT
    r.request_id,
    CASE WHEN o.request_id = r.request_id THEN o.customer_id END AS new_customer_id,
    CASE
        WHEN o.request_id = r.request_id THEN NULL
        WHEN o.request_id < r.request_id
            OR r.email_key IN (SELECT lower(rtrim(email, ' ')) FROM customers)
            THEN 'duplicate_email'
        ELSE 'missing_value'
    END AS reason,
    r.name,
    r.email
FROM registrations AS r
LEFT JOIN opened AS o USING (email_key)
