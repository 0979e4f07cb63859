SELECT 'approved_before_purchase' AS check_name, CAST(count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS BIGINT) AS value FROM shop_orders
UNION ALL
SELECT 'carrier_before_purchase' AS check_name, CAST(count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) AS BIGINT) AS value FROM shop_orders
UNION ALL
SELECT 'customer_delivery_before_purchase' AS check_name, CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS BIGINT) AS value FROM shop_orders
UNION ALL
SELECT 'customer_delivery_before_carrier' AS check_name, CAST(count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) AS BIGINT) AS value FROM shop_orders
