SELECT
    customer_type, customers_count,
    CAST(CAST(sign(customers_count) * sign(all_customers) * ((20000 * abs(customers_count) + abs(all_customers)) // nullif(2 * abs(all_customers), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS customers_share_pct,
    net_revenue,
    CAST(CAST(sign(n) * sign(tn) * ((20000 * abs(n) + abs(tn)) // nullif(2 * abs(tn), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_share_pct,
    avg_customer_aov
FROM (
    SELECT
        *,
        sum(customers_count) OVER () AS all_customers,
        CAST((net_revenue) * 100 AS HUGEINT) AS n,
        CAST(sum(net_revenue) OVER () * 100 AS HUGEINT) AS tn
    FROM (
        SELECT
            customer_type,
            count(*) AS customers_count,
            CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
            CAST(CAST(sign(CAST((sum(avg_order_value)) * 100 AS HUGEINT)) * sign(CAST(count(avg_order_value) AS HUGEINT) * 100) * ((200 * abs(CAST((sum(avg_order_value)) * 100 AS HUGEINT)) + abs(CAST(count(avg_order_value) AS HUGEINT) * 100)) // nullif(2 * abs(CAST(count(avg_order_value) AS HUGEINT) * 100), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_customer_aov
        FROM (
            SELECT *, CASE WHEN orders_count = 1 THEN 'one_time_customer' ELSE 'repeat_customer' END AS customer_type
            FROM customer_value
        )
        GROUP BY customer_type
    )
)
