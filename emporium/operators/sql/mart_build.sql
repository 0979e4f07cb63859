SELECT 'fct_orders' AS mart_name, (SELECT count(*) FROM fct_orders) AS row_count
UNION ALL
SELECT 'fct_order_items' AS mart_name, (SELECT count(*) FROM fct_order_items) AS row_count
UNION ALL
SELECT 'dim_date' AS mart_name, (SELECT count(*) FROM dim_date) AS row_count
UNION ALL
SELECT 'fct_customer_value' AS mart_name, (SELECT count(*) FROM fct_customer_value) AS row_count
UNION ALL
SELECT 'fct_cohort_retention' AS mart_name, (SELECT count(*) FROM fct_cohort_retention) AS row_count
