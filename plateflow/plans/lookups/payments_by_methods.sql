SELECT * FROM payments WHERE lower(rtrim(payment_method, ' ')) IN ('jazzcash', 'easypaisa')
