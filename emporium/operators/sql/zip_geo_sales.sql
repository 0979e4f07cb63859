SELECT
    s.customer_zip_code_prefix, s.delivered_orders, s.net_revenue,
    g.avg_lat, g.avg_lng, g.geolocation_city, g.geolocation_state
FROM (
    SELECT
        _customer_zip_code_prefix AS customer_zip_code_prefix,
        count(*) AS delivered_orders,
        CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue
    FROM fct_orders
    WHERE is_delivered = 1
    GROUP BY 1
) AS s
LEFT JOIN stg_geolocation AS g ON g.zip_code_prefix = s.customer_zip_code_prefix
