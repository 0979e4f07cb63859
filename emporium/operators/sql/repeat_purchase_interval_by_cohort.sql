person_orders AS (
    SELECT customer_unique_id, order_id, min(purchase_date) AS purchase_date
    FROM fct_orders
    WHERE is_delivered = 1 AND customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
    GROUP BY 1, 2
),
numbered AS (
    SELECT
        customer_unique_id, purchase_date,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_date, order_id) AS n
    FROM person_orders
),
per_person AS (
    SELECT
        customer_unique_id,
        min(purchase_date) AS first_date,
        date_diff('day', min(purchase_date), max(purchase_date) FILTER (WHERE n = 2)) AS to_second
    FROM numbered
    GROUP BY customer_unique_id
),
per_cohort AS (
    SELECT
        CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
        count(*) AS cohort_size,
        count(to_second) AS repeat_customers,
        CAST(sum(to_second) AS HUGEINT) AS days_sum,
        median(to_second) AS median_days
    FROM per_person
    GROUP BY 1
)
SELECT
    cohort_month, cohort_size, repeat_customers,
    CAST(CAST(sign(repeat_customers) * sign(cohort_size) * ((20000 * abs(repeat_customers) + abs(cohort_size)) // nullif(2 * abs(cohort_size), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS repeat_share_pct,
    CAST(CAST(sign(days_sum) * sign(repeat_customers) * ((200 * abs(days_sum) + abs(repeat_customers)) // nullif(2 * abs(repeat_customers), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS avg_days_to_second,
    CAST(median_days AS DECIMAL(20,2)) AS median_days_to_second
FROM per_cohort
