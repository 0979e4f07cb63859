month_of AS (
    SELECT order_id, min(purchase_month) AS purchase_month FROM stg_orders WHERE is_delivered = 1 GROUP BY order_id
),
once AS (
    SELECT purchase_month, CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS revenue
    FROM (SELECT DISTINCT * FROM stg_order_items) JOIN month_of USING (order_id) GROUP BY purchase_month
),
items AS (
    SELECT purchase_month, CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS revenue FROM fct_order_items WHERE is_delivered = 1 GROUP BY purchase_month
)
SELECT
    m.purchase_month, o.net_revenue AS order_fact_revenue, i.revenue AS item_fact_revenue, s.revenue AS single_count_revenue,
    CAST(o.net_revenue - s.revenue AS DECIMAL(38,2)) AS order_fact_excess, CAST(i.revenue - s.revenue AS DECIMAL(38,2)) AS item_fact_excess
FROM (SELECT DISTINCT purchase_month FROM stg_orders WHERE is_delivered = 1) AS m
LEFT JOIN order_measures_by_month AS o ON o.purchase_month IS NOT DISTINCT FROM m.purchase_month
LEFT JOIN items AS i ON i.purchase_month IS NOT DISTINCT FROM m.purchase_month
LEFT JOIN once AS s ON s.purchase_month IS NOT DISTINCT FROM m.purchase_month
