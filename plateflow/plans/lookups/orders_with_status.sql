SELECT * FROM food_orders WHERE lower(rtrim(status, ' ')) = 'pending'
