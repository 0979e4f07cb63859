SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows_loaded, count(order_id) AS filled_values, coalesce(sum(strlen(order_id)), 0)::BIGINT AS text_bytes FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows_loaded, count(customer_id) AS filled_values, coalesce(sum(strlen(customer_id)), 0)::BIGINT AS text_bytes FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows_loaded, count(order_status) AS filled_values, coalesce(sum(strlen(order_status)), 0)::BIGINT AS text_bytes FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS rows_loaded, count(order_purchase_timestamp) AS filled_values, NULL::BIGINT AS text_bytes FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS rows_loaded, count(order_approved_at) AS filled_values, NULL::BIGINT AS text_bytes FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS rows_loaded, count(order_delivered_carrier_date) AS filled_values, NULL::BIGINT AS text_bytes FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS rows_loaded, count(order_delivered_customer_date) AS filled_values, NULL::BIGINT AS text_bytes FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS rows_loaded, count(order_estimated_delivery_date) AS filled_values, NULL::BIGINT AS text_bytes FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS rows_loaded, count(order_id) AS filled_values, coalesce(sum(strlen(order_id)), 0)::BIGINT AS text_bytes FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS rows_loaded, count(order_item_id) AS filled_values, NULL::BIGINT AS text_bytes FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS rows_loaded, count(product_id) AS filled_values, coalesce(sum(strlen(product_id)), 0)::BIGINT AS text_bytes FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS rows_loaded, count(seller_id) AS filled_values, coalesce(sum(strlen(seller_id)), 0)::BIGINT AS text_bytes FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS rows_loaded, count(shipping_limit_date) AS filled_values, NULL::BIGINT AS text_bytes FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS rows_loaded, count(price) AS filled_values, NULL::BIGINT AS text_bytes FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS rows_loaded, count(freight_value) AS filled_values, NULL::BIGINT AS text_bytes FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'discount_rate' AS column_name, count(*) AS rows_loaded, count(discount_rate) AS filled_values, NULL::BIGINT AS text_bytes FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows_loaded, count(order_id) AS filled_values, coalesce(sum(strlen(order_id)), 0)::BIGINT AS text_bytes FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS rows_loaded, count(payment_sequential) AS filled_values, NULL::BIGINT AS text_bytes FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS rows_loaded, count(payment_type) AS filled_values, coalesce(sum(strlen(payment_type)), 0)::BIGINT AS text_bytes FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS rows_loaded, count(payment_installments) AS filled_values, NULL::BIGINT AS text_bytes FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS rows_loaded, count(payment_value) AS filled_values, NULL::BIGINT AS text_bytes FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) AS rows_loaded, count(review_id) AS filled_values, coalesce(sum(strlen(review_id)), 0)::BIGINT AS text_bytes FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) AS rows_loaded, count(order_id) AS filled_values, coalesce(sum(strlen(order_id)), 0)::BIGINT AS text_bytes FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) AS rows_loaded, count(review_score) AS filled_values, NULL::BIGINT AS text_bytes FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS rows_loaded, count(review_comment_title) AS filled_values, coalesce(sum(strlen(review_comment_title)), 0)::BIGINT AS text_bytes FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS rows_loaded, count(review_comment_message) AS filled_values, coalesce(sum(strlen(review_comment_message)), 0)::BIGINT AS text_bytes FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS rows_loaded, count(review_creation_date) AS filled_values, NULL::BIGINT AS text_bytes FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS rows_loaded, count(review_answer_timestamp) AS filled_values, NULL::BIGINT AS text_bytes FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows_loaded, count(customer_id) AS filled_values, coalesce(sum(strlen(customer_id)), 0)::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS rows_loaded, count(customer_unique_id) AS filled_values, coalesce(sum(strlen(customer_unique_id)), 0)::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, count(*) AS rows_loaded, count(customer_name) AS filled_values, coalesce(sum(strlen(customer_name)), 0)::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_gender' AS column_name, count(*) AS rows_loaded, count(customer_gender) AS filled_values, coalesce(sum(strlen(customer_gender)), 0)::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_age' AS column_name, count(*) AS rows_loaded, count(customer_age) AS filled_values, NULL::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS rows_loaded, count(customer_zip_code_prefix) AS filled_values, coalesce(sum(strlen(customer_zip_code_prefix)), 0)::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, count(*) AS rows_loaded, count(customer_city) AS filled_values, coalesce(sum(strlen(customer_city)), 0)::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(*) AS rows_loaded, count(customer_state) AS filled_values, coalesce(sum(strlen(customer_state)), 0)::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_segment' AS column_name, count(*) AS rows_loaded, count(customer_segment) AS filled_values, coalesce(sum(strlen(customer_segment)), 0)::BIGINT AS text_bytes FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS rows_loaded, count(product_id) AS filled_values, coalesce(sum(strlen(product_id)), 0)::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) AS rows_loaded, count(product_category_name) AS filled_values, coalesce(sum(strlen(product_category_name)), 0)::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS rows_loaded, count(product_name) AS filled_values, coalesce(sum(strlen(product_name)), 0)::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_brand' AS column_name, count(*) AS rows_loaded, count(product_brand) AS filled_values, coalesce(sum(strlen(product_brand)), 0)::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) AS rows_loaded, count(product_weight_g) AS filled_values, NULL::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) AS rows_loaded, count(product_length_cm) AS filled_values, NULL::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) AS rows_loaded, count(product_height_cm) AS filled_values, NULL::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) AS rows_loaded, count(product_width_cm) AS filled_values, NULL::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'cost' AS column_name, count(*) AS rows_loaded, count(cost) AS filled_values, NULL::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS rows_loaded, count(price) AS filled_values, NULL::BIGINT AS text_bytes FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS rows_loaded, count(seller_id) AS filled_values, coalesce(sum(strlen(seller_id)), 0)::BIGINT AS text_bytes FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_company_name' AS column_name, count(*) AS rows_loaded, count(seller_company_name) AS filled_values, coalesce(sum(strlen(seller_company_name)), 0)::BIGINT AS text_bytes FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_contact_name' AS column_name, count(*) AS rows_loaded, count(seller_contact_name) AS filled_values, coalesce(sum(strlen(seller_contact_name)), 0)::BIGINT AS text_bytes FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_contact_gender' AS column_name, count(*) AS rows_loaded, count(seller_contact_gender) AS filled_values, coalesce(sum(strlen(seller_contact_gender)), 0)::BIGINT AS text_bytes FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_contact_age' AS column_name, count(*) AS rows_loaded, count(seller_contact_age) AS filled_values, NULL::BIGINT AS text_bytes FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS rows_loaded, count(seller_zip_code_prefix) AS filled_values, coalesce(sum(strlen(seller_zip_code_prefix)), 0)::BIGINT AS text_bytes FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) AS rows_loaded, count(seller_city) AS filled_values, coalesce(sum(strlen(seller_city)), 0)::BIGINT AS text_bytes FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) AS rows_loaded, count(seller_state) AS filled_values, coalesce(sum(strlen(seller_state)), 0)::BIGINT AS text_bytes FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'zip_code_prefix' AS column_name, count(*) AS rows_loaded, count(zip_code_prefix) AS filled_values, coalesce(sum(strlen(zip_code_prefix)), 0)::BIGINT AS text_bytes FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) AS rows_loaded, count(geolocation_lat) AS filled_values, NULL::BIGINT AS text_bytes FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) AS rows_loaded, count(geolocation_lng) AS filled_values, NULL::BIGINT AS text_bytes FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) AS rows_loaded, count(geolocation_city) AS filled_values, coalesce(sum(strlen(geolocation_city)), 0)::BIGINT AS text_bytes FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) AS rows_loaded, count(geolocation_state) AS filled_values, coalesce(sum(strlen(geolocation_state)), 0)::BIGINT AS text_bytes FROM geolocation
