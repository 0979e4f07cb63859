SELECT 'shop_orders' AS table_name, count(*) AS rows_stored, CAST(8 AS INTEGER) AS columns_stored FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows_stored, CAST(8 AS INTEGER) AS columns_stored FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows_stored, CAST(5 AS INTEGER) AS columns_stored FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS rows_stored, CAST(7 AS INTEGER) AS columns_stored FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows_stored, CAST(9 AS INTEGER) AS columns_stored FROM customers
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows_stored, CAST(10 AS INTEGER) AS columns_stored FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS rows_stored, CAST(8 AS INTEGER) AS columns_stored FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS rows_stored, CAST(5 AS INTEGER) AS columns_stored FROM geolocation
