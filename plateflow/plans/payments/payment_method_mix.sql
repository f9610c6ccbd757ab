WITH named AS (
    SELECT
        CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
        CASE lower(rtrim(payment_method, ' '))
            WHEN 'cash' THEN 'Cash'
            WHEN 'card' THEN 'Card'
            WHEN 'jazzcash' THEN 'JazzCash'
            WHEN 'easypaisa' THEN 'EasyPaisa'
            ELSE if(payment_method IS NULL, 'none', 'other')
        END AS method,
        lower(rtrim(payment_status, ' ')) AS status,
        amount
    FROM payments
)
SELECT
    payment_month,
    method,
    count(*) AS payment_count,
    count(*) / sum(count(*)) OVER (PARTITION BY payment_month) AS share,
    CAST(coalesce(sum(amount) FILTER (status = 'completed'), 0) AS DECIMAL(20, 2)) AS collected,
    count(*) FILTER (status = 'failed')
        / nullif(count(*) FILTER (status IN ('failed', 'completed')), 0) AS failure_rate
FROM named
GROUP BY payment_month, method
