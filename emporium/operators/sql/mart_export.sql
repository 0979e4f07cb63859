SELECT 'fct_orders' AS mart_name, purchase_month, count(*) AS rows_written FROM fct_orders GROUP BY purchase_month
UNION ALL
SELECT 'fct_order_items' AS mart_name, purchase_month, count(*) AS rows_written FROM fct_order_items GROUP BY purchase_month
UNION ALL
SELECT 'dim_date' AS mart_name, CAST(NULL AS DATE) AS purchase_month, (SELECT count(*) FROM dim_date) AS rows_written
UNION ALL
SELECT 'fct_customer_value' AS mart_name, CAST(NULL AS DATE) AS purchase_month, (SELECT count(*) FROM fct_customer_value) AS rows_written
UNION ALL
SELECT 'fct_cohort_retention' AS mart_name, CAST(NULL AS DATE) AS purchase_month, (SELECT count(*) FROM fct_cohort_retention) AS rows_written
