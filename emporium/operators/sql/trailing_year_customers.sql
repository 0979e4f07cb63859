trailing_months AS (
    SELECT CAST(unnest(generate_series(CAST(min(order_month) AS TIMESTAMP), CAST(max(order_month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM customer_months
),
trailing_active AS (
    SELECT DISTINCT m, customer_unique_id
    FROM (SELECT m FROM trailing_months UNION ALL SELECT CAST(max(m) + INTERVAL 1 MONTH AS DATE) FROM trailing_months)
    JOIN customer_months ON order_month <= m AND order_month > m - INTERVAL 12 MONTH
),
trailing_counts AS (
    SELECT
        m,
        (SELECT count(*) FROM trailing_active AS a WHERE a.m = t.m) AS active_customers,
        (SELECT count(*) FROM customer_cohorts WHERE cohort_month = t.m) AS new_customers,
        (
            SELECT count(*) FROM customer_months AS b JOIN customer_cohorts AS c ON b.customer_unique_id = c.customer_unique_id
            LEFT JOIN trailing_active AS a ON a.customer_unique_id = b.customer_unique_id AND a.m = b.order_month - INTERVAL 1 MONTH
            WHERE b.order_month = t.m AND c.cohort_month < t.m AND a.m IS NULL
        ) AS returned_customers,
        (
            SELECT count(*) FROM trailing_active AS a
            LEFT JOIN trailing_active AS b ON a.customer_unique_id = b.customer_unique_id AND b.m = a.m + INTERVAL 1 MONTH
            WHERE a.m = t.m - INTERVAL 1 MONTH AND b.m IS NULL
        ) AS lost_customers
    FROM trailing_months AS t
)
SELECT
    m AS purchase_month, active_customers, new_customers, returned_customers, lost_customers,
    CAST(CAST((20000 * lost_customers + before) // nullif(2 * before, 0) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS churn_rate_pct
FROM (SELECT *, lag(active_customers) OVER (ORDER BY m) AS before FROM trailing_counts)
