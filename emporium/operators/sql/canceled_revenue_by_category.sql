SELECT
    product_category_name, canceled_items, canceled_orders, lost_net_revenue,
    CAST(CAST(sign(CAST((lost_net_revenue) * 100 AS HUGEINT)) * sign(CAST(sum(lost_net_revenue) OVER () * 100 AS HUGEINT)) * ((20000 * abs(CAST((lost_net_revenue) * 100 AS HUGEINT)) + abs(CAST(sum(lost_net_revenue) OVER () * 100 AS HUGEINT))) // nullif(2 * abs(CAST(sum(lost_net_revenue) OVER () * 100 AS HUGEINT)), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS lost_share_pct
FROM (
    SELECT
        product_category_name,
        count(*) AS canceled_items,
        count(DISTINCT order_id) AS canceled_orders,
        CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS lost_net_revenue
    FROM fct_order_items
    WHERE is_canceled = 1
    GROUP BY 1
)
