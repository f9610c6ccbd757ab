SELECT * FROM restaurants WHERE contact_number IS NOT NULL
