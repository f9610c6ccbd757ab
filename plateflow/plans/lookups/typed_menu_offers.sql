WITH offers AS (
    SELECT DISTINCT
        request_id, table_name,
        CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS doc
    FROM insert_requests
    WHERE table_name = 'menu_items'
),
texts AS (
    SELECT
        request_id,
        doc,
        doc ->> 'restaurant_id' AS restaurant_id,
        doc ->> 'name' AS name,
        doc ->> 'category' AS category,
        doc ->> 'price' AS price
    FROM offers
),
typed AS (
    SELECT
        request_id,
        CASE
            WHEN doc IS NULL
                OR NOT regexp_full_match(restaurant_id, '[+-]?[0-9]+')
                OR (restaurant_id IS NOT NULL AND TRY_CAST(restaurant_id AS BIGINT) IS NULL)
                OR NOT regexp_full_match(
                    price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                )
                THEN 'malformed'
            WHEN restaurant_id IS NULL OR name IS NULL OR price IS NULL
                THEN 'missing_value'
            WHEN length(rtrim(name, ' ')) > 100
                OR length(rtrim(category, ' ')) > 50
                THEN 'too_long'
            WHEN price IS NOT NULL AND TRY_CAST(price AS DECIMAL(10, 2)) IS NULL
                THEN 'overflow'
        END AS row_fault,
        TRY_CAST(restaurant_id AS BIGINT) AS restaurant_id,
        name,
        category,
        TRY_CAST(price AS DECIMAL(10, 2)) AS price
    FROM texts
)
SELECT * EXCLUDE (row_fault) FROM typed WHERE row_fault IS NULL
