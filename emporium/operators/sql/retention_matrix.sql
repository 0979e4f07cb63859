SELECT
    cohort_month,
    max(cohort_size) AS cohort_size,
    max(CASE WHEN month_number = 0 THEN retention_rate_pct END) AS m0,
    max(CASE WHEN month_number = 1 THEN retention_rate_pct END) AS m1,
    max(CASE WHEN month_number = 2 THEN retention_rate_pct END) AS m2,
    max(CASE WHEN month_number = 3 THEN retention_rate_pct END) AS m3,
    max(CASE WHEN month_number = 4 THEN retention_rate_pct END) AS m4,
    max(CASE WHEN month_number = 5 THEN retention_rate_pct END) AS m5,
    max(CASE WHEN month_number = 6 THEN retention_rate_pct END) AS m6,
    max(CASE WHEN month_number = 7 THEN retention_rate_pct END) AS m7,
    max(CASE WHEN month_number = 8 THEN retention_rate_pct END) AS m8,
    max(CASE WHEN month_number = 9 THEN retention_rate_pct END) AS m9,
    max(CASE WHEN month_number = 10 THEN retention_rate_pct END) AS m10,
    max(CASE WHEN month_number = 11 THEN retention_rate_pct END) AS m11,
    max(CASE WHEN month_number = 12 THEN retention_rate_pct END) AS m12
FROM fct_cohort_retention
GROUP BY cohort_month
