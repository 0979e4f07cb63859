SELECT
    min(order_purchase_timestamp) AS min_purchase_date,
    max(order_purchase_timestamp) AS max_purchase_date,
    min(order_delivered_customer_date) AS min_customer_delivery_date,
    max(order_delivered_customer_date) AS max_customer_delivery_date,
    min(order_estimated_delivery_date) AS min_estimated_delivery_date,
    max(order_estimated_delivery_date) AS max_estimated_delivery_date
FROM shop_orders
