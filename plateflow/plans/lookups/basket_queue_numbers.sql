SELECT *, row_number() OVER (ORDER BY request_id) AS queue_number
FROM (SELECT DISTINCT request_id, customer_id FROM basket_requests)
