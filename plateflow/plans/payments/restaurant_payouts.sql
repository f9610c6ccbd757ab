WITH weights AS (
    SELECT order_id, restaurant_id, CAST(sum(subtotal) * 100 AS HUGEINT) AS weight
    FROM order_lines
    JOIN menu_items USING (item_id)
    GROUP BY ALL
    HAVING sum(subtotal) > 0
),
shares AS (
    SELECT
        payment_id, restaurant_id, order_id, CAST(amount * 100 AS HUGEINT) AS cents,
        coalesce(cents * weight // sum(weight) OVER (PARTITION BY payment_id), 0) AS share,
        row_number() OVER (PARTITION BY payment_id ORDER BY weight DESC, restaurant_id) AS place
    FROM payments
    LEFT JOIN weights USING (order_id)
    WHERE lower(rtrim(payment_status, ' ')) = 'completed'
),
topped_up AS (
    SELECT *, share + if(place = 1, cents - sum(share) OVER (PARTITION BY payment_id), 0) AS due
    FROM shares
)
SELECT
    payment_id, restaurant_id, order_id,
    CAST(CAST(due AS BIGINT) * 0.01 AS DECIMAL(10, 2)) AS payout
FROM topped_up
