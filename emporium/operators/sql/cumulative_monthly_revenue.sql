SELECT
    purchase_month,
    net_revenue,
    CAST(sum(net_revenue) OVER (ORDER BY purchase_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS DECIMAL(38,2)) AS cumulative_net_revenue,
    CAST(sum(net_revenue) OVER (PARTITION BY year(purchase_month) ORDER BY purchase_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_net_revenue
FROM order_measures_by_month
WHERE purchase_month IS NOT NULL
