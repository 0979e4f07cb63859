SELECT
    product_category_name, price_band, items_sold, gross_item_revenue, total_discount_amount, net_revenue, gross_profit,
    CAST(CAST(sign(CAST((total_discount_amount) * 100 AS HUGEINT)) * sign(CAST((gross_item_revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((total_discount_amount) * 100 AS HUGEINT)) + abs(CAST((gross_item_revenue) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((gross_item_revenue) * 100 AS HUGEINT)), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS discount_pct,
    CAST(CAST(sign(CAST((gross_profit) * 100 AS HUGEINT)) * sign(CAST((net_revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((gross_profit) * 100 AS HUGEINT)) + abs(CAST((net_revenue) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((net_revenue) * 100 AS HUGEINT)), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS gross_margin_pct
FROM (
    SELECT
        product_category_name,
        CASE
            WHEN price IS NULL THEN 'unknown'
            WHEN price <= 0 THEN 'invalid'
            WHEN price <= 25 THEN 'up_to_25'
            WHEN price <= 50 THEN 'up_to_50'
            WHEN price <= 100 THEN 'up_to_100'
            WHEN price <= 250 THEN 'up_to_250'
            WHEN price <= 500 THEN 'up_to_500'
            WHEN price <= 1000 THEN 'up_to_1000'
            ELSE 'over_1000'
        END AS price_band,
        count(*) AS items_sold,
        CAST(sum(price) AS DECIMAL(38,2)) AS gross_item_revenue,
        CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount_amount,
        CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
        CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
    FROM fct_order_items
    WHERE is_delivered = 1
    GROUP BY 1, 2
)
