WITH visits AS (
    SELECT
        customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM food_orders
    WHERE order_date IS NOT NULL AND lower(rtrim(status, ' ')) <> 'cancelled'
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT
    cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM visits
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
