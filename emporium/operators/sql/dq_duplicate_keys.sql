SELECT 'shop_orders' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows
FROM shop_orders AS t GROUP BY order_id HAVING count(*) >= 2
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows
FROM order_items AS t GROUP BY order_id, order_item_id HAVING count(*) >= 2
UNION ALL
SELECT 'order_payments' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(payment_sequential AS VARCHAR), '') AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows
FROM order_payments AS t GROUP BY order_id, payment_sequential HAVING count(*) >= 2
UNION ALL
SELECT 'order_reviews' AS table_name, coalesce(CAST(review_id AS VARCHAR), '') AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows
FROM order_reviews AS t GROUP BY review_id HAVING count(*) >= 2
UNION ALL
SELECT 'customers' AS table_name, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows
FROM customers AS t GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'products' AS table_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows
FROM products AS t GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'sellers' AS table_name, coalesce(CAST(seller_id AS VARCHAR), '') AS key_value, count(*) AS rows, count(DISTINCT t) AS distinct_rows
FROM sellers AS t GROUP BY seller_id HAVING count(*) >= 2
