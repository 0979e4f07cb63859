bounds AS (
    SELECT max(order_month) AS last_month FROM customer_months
),
grid AS (
    SELECT c.cohort_month, c.cohort_size, CAST(t.k AS INTEGER) AS month_number
    FROM fct_cohort_retention AS c
    CROSS JOIN bounds AS b
    CROSS JOIN range(1, 13) AS t(k)
    WHERE c.month_number = 0 AND date_add(c.cohort_month, to_months(CAST(t.k AS INTEGER))) <= b.last_month
),
pooled AS (
    SELECT
        g.month_number,
        CAST(coalesce(sum(r.active_customers), 0) AS BIGINT) AS active_customers,
        CAST(sum(g.cohort_size) AS BIGINT) AS eligible_customers
    FROM grid AS g
    LEFT JOIN fct_cohort_retention AS r ON r.cohort_month = g.cohort_month AND r.month_number = g.month_number
    GROUP BY g.month_number
)
SELECT month_number, active_customers, eligible_customers,
    CAST(CAST(sign(active_customers) * sign(eligible_customers) * ((20000 * abs(active_customers) + abs(eligible_customers)) // nullif(2 * abs(eligible_customers), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS retention_rate_pct
FROM pooled
