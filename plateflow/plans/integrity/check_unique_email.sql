SELECT
    customer_id, lower(rtrim(email, ' ')) AS email_key, count(*) OVER alike AS holders,
    min(customer_id) OVER alike AS first_customer_id
FROM customers
WINDOW alike AS (PARTITION BY lower(rtrim(email, ' ')))
QUALIFY holders > 1
