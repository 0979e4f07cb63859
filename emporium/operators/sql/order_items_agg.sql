SELECT * FROM order_items_agg
