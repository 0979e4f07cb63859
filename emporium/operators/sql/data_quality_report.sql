SELECT 'grain' AS report, 'customers_rows' AS check_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'customers_distinct_customer_id' AS check_name, CAST((SELECT count(DISTINCT customer_id) FROM customers) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'customers_distinct_customer_unique_id' AS check_name, CAST((SELECT count(DISTINCT customer_unique_id) FROM customers) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'orders_rows' AS check_name, CAST((SELECT count(*) FROM shop_orders) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'orders_distinct_order_id' AS check_name, CAST((SELECT count(DISTINCT order_id) FROM shop_orders) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'order_items_rows' AS check_name, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'order_items_distinct_order_item_key' AS check_name, CAST((SELECT count(DISTINCT struct_pack(a := order_id, b := order_item_id)) FROM order_items) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'order_payments_rows' AS check_name, CAST((SELECT count(*) FROM order_payments) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'order_payments_distinct_payment_key' AS check_name, CAST((SELECT count(DISTINCT struct_pack(a := order_id, b := payment_sequential)) FROM order_payments) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'order_reviews_rows' AS check_name, CAST((SELECT count(*) FROM order_reviews) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'order_reviews_distinct_review_id' AS check_name, CAST((SELECT count(DISTINCT review_id) FROM order_reviews) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'order_reviews_distinct_order_id' AS check_name, CAST((SELECT count(DISTINCT order_id) FROM order_reviews) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'products_rows' AS check_name, CAST((SELECT count(*) FROM products) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'products_distinct_product_id' AS check_name, CAST((SELECT count(DISTINCT product_id) FROM products) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'sellers_rows' AS check_name, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'sellers_distinct_seller_id' AS check_name, CAST((SELECT count(DISTINCT seller_id) FROM sellers) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'geolocation_rows' AS check_name, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS value
UNION ALL
SELECT 'grain' AS report, 'geolocation_distinct_zip_code_prefix' AS check_name, CAST((SELECT count(DISTINCT zip_code_prefix) FROM geolocation) AS BIGINT) AS value
UNION ALL
SELECT 'orphans' AS report, 'orders_without_customer' AS check_name, CAST(count(*) AS BIGINT) AS value FROM shop_orders AS c
WHERE c.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers AS p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'orphans' AS report, 'order_items_without_order' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_items AS c
WHERE c.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'orphans' AS report, 'order_payments_without_order' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_payments AS c
WHERE c.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'orphans' AS report, 'order_reviews_without_order' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_reviews AS c
WHERE c.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'orphans' AS report, 'order_items_without_product' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_items AS c
WHERE c.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'orphans' AS report, 'order_items_without_seller' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_items AS c
WHERE c.seller_id IS NULL OR NOT EXISTS (SELECT 1 FROM sellers AS p WHERE p.seller_id = c.seller_id)
UNION ALL
SELECT 'money' AS report, 'order_items_price_null' AS check_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'money' AS report, 'order_items_price_less_or_equal_zero' AS check_name, CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'money' AS report, 'freight_value_null' AS check_name, CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'money' AS report, 'freight_value_negative' AS check_name, CAST(count(*) FILTER (WHERE freight_value < 0) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'money' AS report, 'discount_rate_null' AS check_name, CAST(count(*) FILTER (WHERE discount_rate IS NULL) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'money' AS report, 'discount_rate_out_of_range' AS check_name, CAST(count(*) FILTER (WHERE discount_rate < 0 OR discount_rate > 1) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'money' AS report, 'payment_value_null' AS check_name, CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS value FROM order_payments
UNION ALL
SELECT 'money' AS report, 'payment_value_less_or_equal_zero' AS check_name, CAST(count(*) FILTER (WHERE payment_value <= 0) AS BIGINT) AS value FROM order_payments
UNION ALL
SELECT 'money' AS report, 'product_cost_null' AS check_name, CAST(count(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS value FROM products
UNION ALL
SELECT 'money' AS report, 'product_price_null' AS check_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS value FROM products
UNION ALL
SELECT 'money' AS report, 'product_cost_negative' AS check_name, CAST(count(*) FILTER (WHERE cost < 0) AS BIGINT) AS value FROM products
UNION ALL
SELECT 'money' AS report, 'product_price_less_or_equal_zero' AS check_name, CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS value FROM products
UNION ALL
SELECT 'date_logic' AS report, 'approved_before_purchase' AS check_name, CAST(count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS BIGINT) AS value FROM shop_orders
UNION ALL
SELECT 'date_logic' AS report, 'carrier_before_purchase' AS check_name, CAST(count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) AS BIGINT) AS value FROM shop_orders
UNION ALL
SELECT 'date_logic' AS report, 'customer_delivery_before_purchase' AS check_name, CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS BIGINT) AS value FROM shop_orders
UNION ALL
SELECT 'date_logic' AS report, 'customer_delivery_before_carrier' AS check_name, CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) AS BIGINT) AS value FROM shop_orders
