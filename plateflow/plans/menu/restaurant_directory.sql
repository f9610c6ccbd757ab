SELECT restaurant_id, name, location, contact_number FROM restaurants
