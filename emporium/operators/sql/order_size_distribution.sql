SELECT
    items_count, orders,
    CAST(CAST(sign(orders) * sign(sum(orders) OVER ()) * ((20000 * abs(orders) + abs(sum(orders) OVER ())) // nullif(2 * abs(sum(orders) OVER ()), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS share_of_orders_pct,
    net_revenue,
    CAST(CAST(sign(CAST((net_revenue) * 100 AS HUGEINT)) * sign(CAST(orders AS HUGEINT) * 100) * ((200 * abs(CAST((net_revenue) * 100 AS HUGEINT)) + abs(CAST(orders AS HUGEINT) * 100)) // nullif(2 * abs(CAST(orders AS HUGEINT) * 100), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value
FROM (
    SELECT items_count, count(*) AS orders, CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue
    FROM fct_orders
    WHERE is_delivered = 1
    GROUP BY items_count
)
