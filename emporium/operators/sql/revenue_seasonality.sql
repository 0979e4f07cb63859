SELECT
    month_number, product_category_name, net_revenue, month_total_revenue,
    CAST(CAST(sign(n) * sign(t) * ((20000 * abs(n) + abs(t)) // nullif(2 * abs(t), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS category_revenue_share_pct
FROM (
    SELECT *, CAST((net_revenue) * 100 AS HUGEINT) AS n, CAST((month_total_revenue) * 100 AS HUGEINT) AS t
    FROM (
        SELECT *, CAST(sum(net_revenue) OVER (PARTITION BY month_number) AS DECIMAL(38,2)) AS month_total_revenue
        FROM (
            SELECT
                CAST(month(purchase_date) AS INTEGER) AS month_number,
                product_category_name,
                CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue
            FROM fct_order_items
            WHERE is_delivered = 1
            GROUP BY 1, 2
        )
    )
)
