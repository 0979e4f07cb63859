SELECT
    purchase_month, delivered_orders, late_orders,
    CAST(CAST(sign(delivered_orders - late_orders) * sign(delivered_orders) * ((20000 * abs(delivered_orders - late_orders) + abs(delivered_orders)) // nullif(2 * abs(delivered_orders), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS on_time_pct,
    CAST(CAST(sign(us) * ((2 * abs(us) + delivered_orders * 864000000) // (2 * delivered_orders * 864000000))
        AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_delivery_days
FROM (
    SELECT
        CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
        count(*) AS delivered_orders,
        count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))
            AS late_orders,
        CAST(sum(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date)) AS HUGEINT) AS us
    FROM (SELECT DISTINCT * FROM shop_orders)
    WHERE order_status = 'delivered'
        AND order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL
    GROUP BY 1
)
