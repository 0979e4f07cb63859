SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, discount_rate, discount_amount, net_item_revenue, order_status, purchase_date, purchase_month, is_delivered, is_canceled, product_category_name, product_name, product_brand, cost, product_weight_kg, product_volume_cm3, seller_city, seller_state, seller_age_group, gross_profit
FROM fct_order_items
