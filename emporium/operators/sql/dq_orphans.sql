SELECT 'orders_without_customer' AS check_name, CAST(count(*) AS BIGINT) AS value FROM shop_orders AS c
WHERE c.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers AS p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'order_items_without_order' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_items AS c
WHERE c.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_payments_without_order' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_payments AS c
WHERE c.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_reviews_without_order' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_reviews AS c
WHERE c.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders AS p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_items_without_product' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_items AS c
WHERE c.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products AS p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'order_items_without_seller' AS check_name, CAST(count(*) AS BIGINT) AS value FROM order_items AS c
WHERE c.seller_id IS NULL OR NOT EXISTS (SELECT 1 FROM sellers AS p WHERE p.seller_id = c.seller_id)
