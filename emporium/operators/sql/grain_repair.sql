SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeats_dropped,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS rows_set_aside,
    (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS rows_kept
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_read, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeats_dropped,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) AS rows_set_aside,
    (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) AS rows_kept
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS rows_read, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS repeats_dropped,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)) AS rows_set_aside,
    (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)) AS rows_kept
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS rows_read, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS repeats_dropped,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS rows_set_aside,
    (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS rows_kept
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS repeats_dropped,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)) AS rows_set_aside,
    (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)) AS rows_kept
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeats_dropped,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS rows_set_aside,
    (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS rows_kept
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows_read, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS repeats_dropped,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS rows_set_aside,
    (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)) AS rows_kept
