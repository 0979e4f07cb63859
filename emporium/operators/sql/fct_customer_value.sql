SELECT * FROM fct_customer_value
