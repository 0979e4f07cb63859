SELECT 'shop_orders' AS table_name, 'order_id' AS layout_key, count(*) AS rows_stored FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS layout_key, count(*) AS rows_stored FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS layout_key, count(*) AS rows_stored FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS layout_key, count(*) AS rows_stored FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS layout_key, count(*) AS rows_stored FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS layout_key, count(*) AS rows_stored FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS layout_key, count(*) AS rows_stored FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'zip_code_prefix' AS layout_key, count(*) AS rows_stored FROM geolocation
