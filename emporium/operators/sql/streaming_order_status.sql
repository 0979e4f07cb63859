SELECT
    order_id,
    count(*) AS rows_seen,
    CAST(max(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END) AS INTEGER) AS is_delivered,
    CAST(max(CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END) AS INTEGER) AS is_canceled,
    min(order_purchase_timestamp) AS first_purchase_timestamp,
    max(order_delivered_customer_date) AS delivered_customer_date
FROM shop_orders
GROUP BY order_id
