SELECT 'executive_overview' AS metric_name, CAST(1 AS BIGINT) AS row_count
UNION ALL
SELECT 'monthly_sales', (SELECT count(*) FROM order_measures_by_month)
UNION ALL
SELECT 'category_performance', (SELECT count(*) FROM item_measures_by_category)
UNION ALL
SELECT 'monthly_category_performance', (SELECT count(*) FROM item_measures_by_month_category)
UNION ALL
SELECT 'monthly_category_share', (SELECT count(*) FROM item_measures_by_month_category)
UNION ALL
SELECT 'customer_value', (SELECT count(*) FROM customer_value)
UNION ALL
SELECT 'repeat_customer_contribution', (SELECT count(DISTINCT orders_count = 1) FROM customer_value)
UNION ALL
SELECT 'cohort_retention', (SELECT count(*) FROM fct_cohort_retention)
