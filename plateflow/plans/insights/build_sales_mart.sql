SELECT
    order_detail_id,
    order_id,
    CAST(order_date AS DATE) AS order_day,
    CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    lower(rtrim(status, ' ')) AS status,
    customer_id,
    customers.name AS customer_name,
    lower(rtrim(payment_method, ' ')) AS payment_method,
    lower(rtrim(payment_status, ' ')) AS payment_status,
    item_id,
    menu_items.name AS item_name,
    lower(rtrim(category, ' ')) AS category,
    restaurant_id,
    restaurants.name AS restaurant_name,
    lower(rtrim(location, ' ')) AS location,
    quantity,
    subtotal
FROM order_lines
LEFT JOIN (
    SELECT *
    FROM food_orders
    LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM payments ORDER BY payment_id) USING (order_id)
) USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN menu_items USING (item_id)
LEFT JOIN restaurants USING (restaurant_id)
