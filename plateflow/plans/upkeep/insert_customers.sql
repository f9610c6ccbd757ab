WITH offers AS (
    SELECT DISTINCT
        request_id, table_name,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM insert_requests
    WHERE table_name = 'customers'
),
texts AS (
    SELECT
        request_id,
        doc,
        doc ->> 'name' AS name,
        doc ->> 'email' AS email,
        doc ->> 'phone' AS phone,
        doc ->> 'address' AS address,
        doc ->> 'password_hash' AS password_hash
    FROM offers
),
typed AS (
    SELECT
        request_id,
        CASE
            WHEN doc IS NULL
                THEN 'malformed'
            WHEN name IS NULL OR email IS NULL OR password_hash IS NULL
                THEN 'missing_value'
            WHEN length(rtrim(name, ' ')) > 100
                OR length(rtrim(email, ' ')) > 150
                OR length(rtrim(phone, ' ')) > 20
                OR length(rtrim(address, ' ')) > 300
                OR length(rtrim(password_hash, ' ')) > 256
                THEN 'too_long'
        END AS row_fault,
        name,
        email,
        phone,
        address,
        password_hash
    FROM texts
),
judged AS (
    SELECT
        typed.*,
        CASE
            WHEN row_fault IS NOT NULL THEN row_fault
            WHEN lower(rtrim(email, ' ')) IN (SELECT lower(rtrim(email, ' ')) FROM customers)
                OR request_id > min(request_id)
                    OVER (PARTITION BY lower(rtrim(email, ' ')), row_fault)
                THEN 'duplicate_email'
        END AS reason
    FROM typed
),
accepted AS (
    SELECT
        *,
        (SELECT coalesce(max(customer_id), 0) FROM customers)
            + row_number() OVER (ORDER BY request_id) AS customer_id
    FROM judged
    WHERE reason IS NULL
)
SELECT
    request_id, judged.reason,
    a.customer_id, a.name, a.email, a.phone, a.address
FROM judged
LEFT JOIN accepted AS a USING (request_id)
