per_plan AS (
    SELECT
        max_payment_installments,
        count(*) AS orders,
        CAST(sum(net_item_revenue) AS DECIMAL(38,2)) AS net_revenue,
        CAST(sum(total_payment_value) AS DECIMAL(38,2)) AS total_payment_value
    FROM fct_orders
    WHERE is_delivered = 1
    GROUP BY max_payment_installments
),
with_total AS (
    SELECT *, sum(orders) OVER () AS all_orders, CAST(net_revenue * 100 AS HUGEINT) AS n, CAST(orders AS HUGEINT) * 100 AS k
    FROM per_plan
)
SELECT
    max_payment_installments, orders,
    CAST(CAST(sign(orders) * sign(all_orders) * ((20000 * abs(orders) + abs(all_orders)) // nullif(2 * abs(all_orders), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS share_of_orders_pct,
    net_revenue, total_payment_value,
    CAST(CAST(sign(n) * sign(k) * ((200 * abs(n) + abs(k)) // nullif(2 * abs(k), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value
FROM with_total
