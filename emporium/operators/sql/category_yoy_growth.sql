cur AS (
    SELECT purchase_month, product_category_name, net_revenue
    FROM item_measures_by_month_category
    WHERE purchase_month IS NOT NULL
)
SELECT
    CAST(year(c.purchase_month) AS INTEGER) AS year,
    CAST(month(c.purchase_month) AS INTEGER) AS month_number,
    c.product_category_name,
    c.net_revenue,
    p.net_revenue AS prev_year_net_revenue,
    CAST(CAST(sign(CAST((c.net_revenue - p.net_revenue) * 100 AS HUGEINT)) * sign(CAST((p.net_revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((c.net_revenue - p.net_revenue) * 100 AS HUGEINT)) + abs(CAST((p.net_revenue) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((p.net_revenue) * 100 AS HUGEINT)), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS yoy_growth_pct
FROM cur AS c
LEFT JOIN cur AS p
    ON p.purchase_month = CAST(c.purchase_month - INTERVAL 12 MONTH AS DATE)
    AND p.product_category_name IS NOT DISTINCT FROM c.product_category_name
