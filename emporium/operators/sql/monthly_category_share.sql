SELECT
    purchase_month, product_category_name, items_sold, orders_count, net_revenue, monthly_total_revenue,
    CAST(CAST(sign(n) * sign(t) * ((20000 * abs(n) + abs(t)) // nullif(2 * abs(t), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS category_revenue_share_pct,
    category_rank_by_revenue, gross_profit, gross_margin_pct, avg_item_revenue
FROM (
    SELECT *, CAST((net_revenue) * 100 AS HUGEINT) AS n, CAST((monthly_total_revenue) * 100 AS HUGEINT) AS t
    FROM (
        SELECT
            m.*,
            CAST(sum(net_revenue) OVER (PARTITION BY purchase_month) AS DECIMAL(38,2)) AS monthly_total_revenue,
            CAST(rank() OVER (PARTITION BY purchase_month ORDER BY net_revenue DESC NULLS FIRST) AS INTEGER)
                AS category_rank_by_revenue
        FROM item_measures_by_month_category AS m
    )
)
