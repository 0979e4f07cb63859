SELECT * FROM customer_cohorts
