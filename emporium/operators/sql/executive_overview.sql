SELECT
    total_orders, delivered_orders, canceled_orders,
    CAST(CAST(sign(canceled_orders) * sign(total_orders) * ((20000 * abs(canceled_orders) + abs(total_orders)) // nullif(2 * abs(total_orders), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS cancellation_rate_pct,
    net_revenue, gross_item_revenue, total_discount_amount, total_freight_value,
    CAST(CAST(sign(n) * sign(k) * ((200 * abs(n) + abs(k)) // nullif(2 * abs(k), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS aov
FROM (
    SELECT *, CAST((net_revenue) * 100 AS HUGEINT) AS n, CAST(delivered_orders AS HUGEINT) * 100 AS k
    FROM (
            SELECT
                count(*) AS total_orders,
                count(*) FILTER (WHERE is_delivered = 1) AS delivered_orders,
                count(*) FILTER (WHERE is_canceled = 1) AS canceled_orders,
                CAST(sum(net_item_revenue) FILTER (WHERE is_delivered = 1) AS DECIMAL(38,2)) AS net_revenue,
                CAST(sum(gross_item_revenue) FILTER (WHERE is_delivered = 1) AS DECIMAL(38,2)) AS gross_item_revenue,
                CAST(sum(total_discount_amount) FILTER (WHERE is_delivered = 1) AS DECIMAL(38,2)) AS total_discount_amount,
                CAST(sum(total_freight_value) FILTER (WHERE is_delivered = 1) AS DECIMAL(38,2)) AS total_freight_value
            FROM fct_orders
    )
)
