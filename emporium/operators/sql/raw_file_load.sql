SELECT 'shop_orders' AS table_name, count(*) AS rows_loaded FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows_loaded FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows_loaded FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS rows_loaded FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows_loaded FROM customers
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows_loaded FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS rows_loaded FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS rows_loaded FROM geolocation
