SELECT
    product_category_name, items_sold, orders_count, net_revenue, gross_profit, gross_margin_pct, avg_item_revenue,
    CAST(CAST(sign(n) * sign(t) * ((20000 * abs(n) + abs(t)) // nullif(2 * abs(t), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_share_pct,
    CAST(rank() OVER (ORDER BY net_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank,
    CAST(rank() OVER (ORDER BY gross_margin_pct DESC NULLS FIRST) AS INTEGER) AS margin_rank
FROM (
    SELECT *, CAST((net_revenue) * 100 AS HUGEINT) AS n, CAST(sum(net_revenue) OVER () * 100 AS HUGEINT) AS t
    FROM item_measures_by_category
)
