SELECT
    'quantity' AS rule, order_detail_id AS row_key, 'order_lines' AS table_name,
    CAST(quantity AS VARCHAR) AS bad_value
FROM order_lines
WHERE quantity < 1
