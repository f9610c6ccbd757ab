SELECT customer_id, name, email FROM customers
