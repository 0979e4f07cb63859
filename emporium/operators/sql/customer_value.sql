SELECT * FROM customer_value
