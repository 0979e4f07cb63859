SELECT
    seller_id, seller_state, items_sold, orders_count, net_revenue, gross_profit,
    CAST(CAST(sign(p) * sign(n) * ((20000 * abs(p) + abs(n)) // nullif(2 * abs(n), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS gross_margin_pct,
    CAST(CAST(sign(n) * sign(k) * ((200 * abs(n) + abs(k)) // nullif(2 * abs(k), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_item_revenue
FROM (
    SELECT *, CAST((gross_profit) * 100 AS HUGEINT) AS p, CAST((net_revenue) * 100 AS HUGEINT) AS n, CAST(items_sold AS HUGEINT) * 100 AS k
    FROM (
        SELECT
            seller_id,
            max(seller_state) AS seller_state,
            count(*) AS items_sold,
            count(DISTINCT order_id) AS orders_count,
            CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
            CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
        FROM fct_order_items
        WHERE is_delivered = 1
        GROUP BY seller_id
    )
)
