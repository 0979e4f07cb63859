SELECT 'order_items' AS table_name, 'order_items_price_null' AS check_name, order_id AS key1, CAST(order_item_id AS VARCHAR) AS key2 FROM order_items WHERE price IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'order_items_price_less_or_equal_zero' AS check_name, order_id AS key1, CAST(order_item_id AS VARCHAR) AS key2 FROM order_items WHERE price <= 0
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value_null' AS check_name, order_id AS key1, CAST(order_item_id AS VARCHAR) AS key2 FROM order_items WHERE freight_value IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value_negative' AS check_name, order_id AS key1, CAST(order_item_id AS VARCHAR) AS key2 FROM order_items WHERE freight_value < 0
UNION ALL
SELECT 'order_items' AS table_name, 'discount_rate_null' AS check_name, order_id AS key1, CAST(order_item_id AS VARCHAR) AS key2 FROM order_items WHERE discount_rate IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'discount_rate_out_of_range' AS check_name, order_id AS key1, CAST(order_item_id AS VARCHAR) AS key2 FROM order_items WHERE discount_rate < 0 OR discount_rate > 1
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value_null' AS check_name, order_id AS key1, CAST(payment_sequential AS VARCHAR) AS key2 FROM order_payments WHERE payment_value IS NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value_less_or_equal_zero' AS check_name, order_id AS key1, CAST(payment_sequential AS VARCHAR) AS key2 FROM order_payments WHERE payment_value <= 0
UNION ALL
SELECT 'products' AS table_name, 'product_cost_null' AS check_name, product_id AS key1, CAST(NULL AS VARCHAR) AS key2 FROM products WHERE cost IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_price_null' AS check_name, product_id AS key1, CAST(NULL AS VARCHAR) AS key2 FROM products WHERE price IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_cost_negative' AS check_name, product_id AS key1, CAST(NULL AS VARCHAR) AS key2 FROM products WHERE cost < 0
UNION ALL
SELECT 'products' AS table_name, 'product_price_less_or_equal_zero' AS check_name, product_id AS key1, CAST(NULL AS VARCHAR) AS key2 FROM products WHERE price <= 0
UNION ALL
SELECT 'shop_orders' AS table_name, 'approved_before_purchase' AS check_name, order_id AS key1, CAST(NULL AS VARCHAR) AS key2 FROM shop_orders WHERE order_approved_at < order_purchase_timestamp
UNION ALL
SELECT 'shop_orders' AS table_name, 'carrier_before_purchase' AS check_name, order_id AS key1, CAST(NULL AS VARCHAR) AS key2 FROM shop_orders WHERE order_delivered_carrier_date < order_purchase_timestamp
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_delivery_before_purchase' AS check_name, order_id AS key1, CAST(NULL AS VARCHAR) AS key2 FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_delivery_before_carrier' AS check_name, order_id AS key1, CAST(NULL AS VARCHAR) AS key2 FROM shop_orders WHERE order_delivered_customer_date < order_delivered_carrier_date
