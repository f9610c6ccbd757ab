WITH counted AS (
    SELECT customers.*, coalesce(orders, 0) AS orders
    FROM customers
    LEFT JOIN (SELECT customer_id, count(*) AS orders FROM food_orders GROUP BY ALL)
        USING (customer_id)
)
SELECT
    min(customer_id) AS customer_id,
    arg_min(name, counted.customer_id) AS name,
    arg_min(email, counted.customer_id) AS email,
    arg_min(phone, counted.customer_id) FILTER (phone IS NOT NULL) AS phone,
    arg_min(address, counted.customer_id) FILTER (address IS NOT NULL) AS address,
    count(*) - 1 AS accounts_merged,
    CAST(sum(orders) - arg_min(orders, counted.customer_id) AS BIGINT) AS orders_moved,
    CAST(sum(orders) AS BIGINT) AS order_count
FROM counted
GROUP BY lower(rtrim(counted.email, ' '))
