SELECT 'customers_rows' AS check_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS value
UNION ALL
SELECT 'customers_distinct_customer_id' AS check_name, CAST((SELECT count(DISTINCT customer_id) FROM customers) AS BIGINT) AS value
UNION ALL
SELECT 'customers_distinct_customer_unique_id' AS check_name, CAST((SELECT count(DISTINCT customer_unique_id) FROM customers) AS BIGINT) AS value
UNION ALL
SELECT 'orders_rows' AS check_name, CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS value
UNION ALL
SELECT 'orders_distinct_order_id' AS check_name, CAST((SELECT count(DISTINCT order_id) FROM shop_orders) AS BIGINT) AS value
UNION ALL
SELECT 'order_items_rows' AS check_name, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS value
UNION ALL
SELECT 'order_items_distinct_order_item_key' AS check_name, CAST((SELECT count(DISTINCT struct_pack(a := order_id, b := order_item_id)) FROM order_items) AS BIGINT) AS value
UNION ALL
SELECT 'order_payments_rows' AS check_name, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS value
UNION ALL
SELECT 'order_payments_distinct_payment_key' AS check_name, CAST((SELECT count(DISTINCT struct_pack(a := order_id, b := payment_sequential)) FROM order_payments) AS BIGINT) AS value
UNION ALL
SELECT 'order_reviews_rows' AS check_name, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS value
UNION ALL
SELECT 'order_reviews_distinct_review_id' AS check_name, CAST((SELECT count(DISTINCT review_id) FROM order_reviews) AS BIGINT) AS value
UNION ALL
SELECT 'order_reviews_distinct_order_id' AS check_name, CAST((SELECT count(DISTINCT order_id) FROM order_reviews) AS BIGINT) AS value
UNION ALL
SELECT 'products_rows' AS check_name, CAST((SELECT count(*) FROM products) AS BIGINT) AS value
UNION ALL
SELECT 'products_distinct_product_id' AS check_name, CAST((SELECT count(DISTINCT product_id) FROM products) AS BIGINT) AS value
UNION ALL
SELECT 'sellers_rows' AS check_name, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS value
UNION ALL
SELECT 'sellers_distinct_seller_id' AS check_name, CAST((SELECT count(DISTINCT seller_id) FROM sellers) AS BIGINT) AS value
UNION ALL
SELECT 'geolocation_rows' AS check_name, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS value
UNION ALL
SELECT 'geolocation_distinct_zip_code_prefix' AS check_name, CAST((SELECT count(DISTINCT zip_code_prefix) FROM geolocation) AS BIGINT) AS value
