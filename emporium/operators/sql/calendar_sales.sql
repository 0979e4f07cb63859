o AS (
    SELECT purchase_date, count(*) AS n, CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net
    FROM fct_orders WHERE is_delivered = 1 GROUP BY purchase_date
),
i AS (
    SELECT purchase_date, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gp
    FROM fct_order_items WHERE is_delivered = 1 GROUP BY purchase_date
)
SELECT d.date_day, CAST(coalesce(o.n, 0) AS BIGINT) AS delivered_orders, o.net AS net_revenue, i.gp AS gross_profit
FROM dim_date AS d
LEFT JOIN o ON o.purchase_date = d.date_day
LEFT JOIN i ON i.purchase_date = d.date_day
