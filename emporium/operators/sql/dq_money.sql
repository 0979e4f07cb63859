SELECT 'order_items_price_null' AS check_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'order_items_price_less_or_equal_zero' AS check_name, CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'freight_value_null' AS check_name, CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'freight_value_negative' AS check_name, CAST(count(*) FILTER (WHERE freight_value < 0) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'discount_rate_null' AS check_name, CAST(count(*) FILTER (WHERE discount_rate IS NULL) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'discount_rate_out_of_range' AS check_name, CAST(count(*) FILTER (WHERE discount_rate < 0 OR discount_rate > 1) AS BIGINT) AS value FROM order_items
UNION ALL
SELECT 'payment_value_null' AS check_name, CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS value FROM order_payments
UNION ALL
SELECT 'payment_value_less_or_equal_zero' AS check_name, CAST(count(*) FILTER (WHERE payment_value <= 0) AS BIGINT) AS value FROM order_payments
UNION ALL
SELECT 'product_cost_null' AS check_name, CAST(count(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS value FROM products
UNION ALL
SELECT 'product_price_null' AS check_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS value FROM products
UNION ALL
SELECT 'product_cost_negative' AS check_name, CAST(count(*) FILTER (WHERE cost < 0) AS BIGINT) AS value FROM products
UNION ALL
SELECT 'product_price_less_or_equal_zero' AS check_name, CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS value FROM products
