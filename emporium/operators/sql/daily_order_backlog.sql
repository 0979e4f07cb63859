known AS (
    SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS placed, CAST(order_delivered_customer_date AS DATE) AS arrived,
        CAST(order_estimated_delivery_date AS DATE) AS estimate
    FROM shop_orders
    WHERE order_status = 'delivered' AND CAST(order_purchase_timestamp AS DATE) <= CAST(order_delivered_customer_date AS DATE)
)
SELECT
    date_day,
    (SELECT count(*) FROM known WHERE placed = date_day) AS orders_placed,
    (SELECT count(*) FROM known WHERE arrived = date_day) AS orders_arrived,
    (SELECT count(*) FROM known WHERE placed <= date_day AND arrived > date_day) AS open_orders,
    (SELECT count(*) FROM known WHERE placed <= date_day AND arrived > date_day AND estimate < date_day) AS overdue_orders
FROM dim_date
