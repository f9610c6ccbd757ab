WITH judged_restaurants AS (
    SELECT
        'restaurants' AS table_name,
        restaurant_id AS row_key,
        CASE
            WHEN length(rtrim(name, ' ')) > 100
                OR length(rtrim(location, ' ')) > 200
                OR length(rtrim(contact_number, ' ')) > 20
                THEN 'too_long'
        END AS fault
    FROM restaurants
),
checked_customers AS (
    SELECT
        'customers' AS table_name,
        customer_id AS row_key,
        lower(rtrim(email, ' ')) AS held,
        CASE
            WHEN length(rtrim(name, ' ')) > 100
                OR length(rtrim(email, ' ')) > 150
                OR length(rtrim(phone, ' ')) > 20
                OR length(rtrim(address, ' ')) > 300
                OR length(rtrim(password_hash, ' ')) > 256
                THEN 'too_long'
        END AS fault
    FROM customers
),
judged_customers AS (
    SELECT
        table_name, row_key,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN row_key > min(row_key) OVER (PARTITION BY held, fault) THEN 'duplicate'
        END AS fault
    FROM checked_customers
),
judged_menu_items AS (
    SELECT
        'menu_items' AS table_name,
        item_id AS row_key,
        CASE
            WHEN length(rtrim(name, ' ')) > 100
                OR length(rtrim(category, ' ')) > 50
                THEN 'too_long'
            WHEN restaurant_id NOT IN (SELECT row_key FROM judged_restaurants WHERE fault IS NULL)
                THEN 'orphan'
        END AS fault
    FROM menu_items
),
judged_food_orders AS (
    SELECT
        'food_orders' AS table_name,
        order_id AS row_key,
        CASE
            WHEN lower(rtrim(status, ' ')) NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
                THEN 'bad_value'
            WHEN customer_id NOT IN (SELECT row_key FROM judged_customers WHERE fault IS NULL)
                THEN 'orphan'
        END AS fault
    FROM food_orders
),
judged_order_lines AS (
    SELECT
        'order_lines' AS table_name,
        order_detail_id AS row_key,
        CASE
            WHEN quantity < 1
                THEN 'bad_value'
            WHEN order_id NOT IN (SELECT row_key FROM judged_food_orders WHERE fault IS NULL)
                OR item_id NOT IN (SELECT row_key FROM judged_menu_items WHERE fault IS NULL)
                THEN 'orphan'
        END AS fault
    FROM order_lines
),
checked_payments AS (
    SELECT
        'payments' AS table_name,
        payment_id AS row_key,
        order_id AS held,
        CASE
            WHEN lower(rtrim(payment_method, ' ')) NOT IN ('cash', 'card', 'jazzcash', 'easypaisa')
                OR lower(rtrim(payment_status, ' ')) NOT IN ('pending', 'completed', 'failed')
                THEN 'bad_value'
            WHEN order_id NOT IN (SELECT row_key FROM judged_food_orders WHERE fault IS NULL)
                THEN 'orphan'
        END AS fault
    FROM payments
),
judged_payments AS (
    SELECT
        table_name, row_key,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN row_key > min(row_key) OVER (PARTITION BY held, fault) THEN 'duplicate'
        END AS fault
    FROM checked_payments
)
SELECT table_name, row_key, coalesce(fault, 'loaded') AS outcome
FROM (
    SELECT * FROM judged_restaurants
    UNION ALL SELECT * FROM judged_customers
    UNION ALL SELECT * FROM judged_menu_items
    UNION ALL SELECT * FROM judged_food_orders
    UNION ALL SELECT * FROM judged_order_lines
    UNION ALL SELECT * FROM judged_payments
)
