SELECT * FROM item_measures_by_month_category
