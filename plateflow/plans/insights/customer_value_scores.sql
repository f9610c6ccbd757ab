WITH habits AS (
    SELECT
        customer_id,
        CAST(DATE '2026-01-15' - CAST(max(order_date) AS DATE) AS INTEGER) AS recency_days,
        count(*) AS order_count,
        CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS spend
    FROM food_orders
    JOIN customers USING (customer_id)
    WHERE order_date IS NOT NULL AND lower(rtrim(status, ' ')) = 'completed'
    GROUP BY customer_id
)
SELECT
    *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
        AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER)
        AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER)
        AS spend_score
FROM habits
