SELECT
    seller_state, items_sold, net_revenue, freight_value,
    CAST(CAST(sign(CAST((freight_value) * 100 AS HUGEINT)) * sign(CAST((net_revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((freight_value) * 100 AS HUGEINT)) + abs(CAST((net_revenue) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((net_revenue) * 100 AS HUGEINT)), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS freight_share_pct,
    CAST(CAST(sign(CAST((freight_value) * 100 AS HUGEINT)) * sign(CAST(items_sold AS HUGEINT) * 100) * ((200 * abs(CAST((freight_value) * 100 AS HUGEINT)) + abs(CAST(items_sold AS HUGEINT) * 100)) // nullif(2 * abs(CAST(items_sold AS HUGEINT) * 100), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_freight_per_item
FROM (
    SELECT
        seller_state,
        count(*) AS items_sold,
        CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
        CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight_value
    FROM fct_order_items
    WHERE is_delivered = 1
    GROUP BY seller_state
)
