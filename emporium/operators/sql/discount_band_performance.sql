SELECT
    discount_band, items_sold, net_revenue, total_discount_amount, gross_profit,
    CAST(CAST(sign(CAST((gross_profit) * 100 AS HUGEINT)) * sign(CAST((net_revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((gross_profit) * 100 AS HUGEINT)) + abs(CAST((net_revenue) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((net_revenue) * 100 AS HUGEINT)), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS gross_margin_pct
FROM (
    SELECT
        CASE
            WHEN discount_rate IS NULL THEN 'unknown'
            WHEN discount_rate < 0 OR discount_rate > 1 THEN 'invalid'
            WHEN discount_rate = 0 THEN 'none'
            WHEN discount_rate <= 0.10 THEN 'up_to_10'
            WHEN discount_rate <= 0.25 THEN 'up_to_25'
            WHEN discount_rate <= 0.50 THEN 'up_to_50'
            ELSE 'over_50'
        END AS discount_band,
        count(*) AS items_sold,
        CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
        CAST(sum(discount_amount) AS DECIMAL(38,2)) AS total_discount_amount,
        CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
    FROM fct_order_items
    WHERE is_delivered = 1
    GROUP BY 1
)
