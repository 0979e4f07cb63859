SELECT order_id, customer_id, order_status, purchase_date, purchase_month, is_delivered, is_canceled, customer_unique_id, customer_age_group, customer_city, customer_state, customer_segment, items_count, products_count, sellers_count, gross_item_revenue, total_discount_amount, net_item_revenue, total_freight_value, payment_parts_count, total_payment_value, max_payment_installments, review_score, has_review_comment, review_answer_days
FROM fct_orders
