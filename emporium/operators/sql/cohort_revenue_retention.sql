rev AS (
    SELECT
        a.cohort_month,
        CAST((year(o.purchase_month) - year(a.cohort_month)) * 12 + (month(o.purchase_month) - month(a.cohort_month))
            AS INTEGER) AS month_number,
        CAST(sum(o.net_item_revenue) AS DECIMAL(38,2)) AS revenue
    FROM fct_orders AS o
    JOIN customer_cohorts AS a ON a.customer_unique_id = o.customer_unique_id
    WHERE o.is_delivered = 1 AND o.purchase_month IS NOT NULL
    GROUP BY 1, 2
),
joined AS (
    SELECT
        r.cohort_month, r.month_number, r.active_customers, v.revenue,
        CAST(max(CASE WHEN r.month_number = 0 THEN v.revenue END) OVER (PARTITION BY r.cohort_month) AS DECIMAL(38,2))
            AS first_month_revenue
    FROM fct_cohort_retention AS r
    LEFT JOIN rev AS v ON v.cohort_month = r.cohort_month AND v.month_number = r.month_number
)
SELECT
    cohort_month, month_number, active_customers, revenue, first_month_revenue,
    CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST((first_month_revenue) * 100 AS HUGEINT)) * ((20000 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST((first_month_revenue) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((first_month_revenue) * 100 AS HUGEINT)), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_retention_pct
FROM joined
