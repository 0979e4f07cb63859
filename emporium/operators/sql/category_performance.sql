SELECT * FROM item_measures_by_category
