SELECT * FROM customer_months
