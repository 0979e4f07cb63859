delays AS (
    SELECT
        order_id,
        date_diff('day', CAST(max(order_estimated_delivery_date) AS DATE), CAST(max(order_delivered_customer_date) AS DATE))
            AS delay
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_id IS NOT NULL
    GROUP BY order_id
    HAVING max(order_delivered_customer_date) IS NOT NULL AND max(order_estimated_delivery_date) IS NOT NULL
),
order_categories AS (
    SELECT DISTINCT order_id, purchase_month, product_category_name
    FROM fct_order_items
    WHERE is_delivered = 1
),
per_group AS (
    SELECT
        c.purchase_month, c.product_category_name,
        count(*) AS delivered_orders,
        count(*) FILTER (WHERE d.delay > 0) AS late_orders,
        CAST(sum(d.delay) AS HUGEINT) AS delay_sum
    FROM order_categories AS c
    JOIN delays AS d ON d.order_id = c.order_id
    GROUP BY 1, 2
)
SELECT
    purchase_month, product_category_name, delivered_orders, late_orders,
    CAST(CAST(sign(late_orders) * sign(delivered_orders) * ((20000 * abs(late_orders) + abs(delivered_orders)) // nullif(2 * abs(delivered_orders), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS late_share_pct,
    CAST(CAST(sign(delay_sum) * sign(delivered_orders) * ((200 * abs(delay_sum) + abs(delivered_orders)) // nullif(2 * abs(delivered_orders), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_days_vs_estimate
FROM per_group
