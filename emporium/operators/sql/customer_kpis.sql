SELECT
    total_customers, repeat_customers,
    CAST(CAST(sign(repeat_customers) * sign(total_customers) * ((20000 * abs(repeat_customers) + abs(total_customers)) // nullif(2 * abs(total_customers), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS repeat_customer_share_pct,
    CAST(CAST(sign(rn) * sign(tn) * ((20000 * abs(rn) + abs(tn)) // nullif(2 * abs(tn), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS repeat_revenue_share_pct,
    CAST(CAST(sign(tn) * sign(CAST(total_customers AS HUGEINT) * 100) * ((200 * abs(tn) + abs(CAST(total_customers AS HUGEINT) * 100)) // nullif(2 * abs(CAST(total_customers AS HUGEINT) * 100), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_revenue_per_customer,
    CAST(CAST(sign(orders) * sign(total_customers) * ((200 * abs(orders) + abs(total_customers)) // nullif(2 * abs(total_customers), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_orders_per_customer
FROM (
    SELECT *, CAST((repeat_revenue) * 100 AS HUGEINT) AS rn, CAST((revenue) * 100 AS HUGEINT) AS tn
    FROM (
        SELECT
            count(*) AS total_customers,
            count(*) FILTER (WHERE is_repeat_customer = 1) AS repeat_customers,
            sum(net_revenue) FILTER (WHERE is_repeat_customer = 1) AS repeat_revenue,
            sum(net_revenue) AS revenue,
            CAST(sum(orders_count) AS HUGEINT) AS orders
        FROM fct_customer_value
    )
)
