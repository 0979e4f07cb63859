SELECT * FROM order_measures_by_month
