WITH offers AS (
    SELECT DISTINCT
        request_id, table_name,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM insert_requests
    WHERE table_name = 'restaurants'
),
texts AS (
    SELECT
        request_id,
        doc,
        doc ->> 'name' AS name,
        doc ->> 'location' AS location,
        doc ->> 'contact_number' AS contact_number
    FROM offers
),
typed AS (
    SELECT
        request_id,
        CASE
            WHEN doc IS NULL
                THEN 'malformed'
            WHEN name IS NULL OR location IS NULL
                THEN 'missing_value'
            WHEN length(rtrim(name, ' ')) > 100
                OR length(rtrim(location, ' ')) > 200
                OR length(rtrim(contact_number, ' ')) > 20
                THEN 'too_long'
        END AS row_fault,
        name,
        location,
        contact_number
    FROM texts
),
judged AS (
    SELECT *, row_fault AS reason FROM typed
),
accepted AS (
    SELECT
        *,
        (SELECT coalesce(max(restaurant_id), 0) FROM restaurants)
            + row_number() OVER (ORDER BY request_id) AS restaurant_id
    FROM judged
    WHERE reason IS NULL
)
SELECT
    request_id, judged.reason,
    a.restaurant_id, a.name, a.location, a.contact_number
FROM judged
LEFT JOIN accepted AS a USING (request_id)
