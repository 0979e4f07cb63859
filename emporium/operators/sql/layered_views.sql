SELECT 'stg_orders' AS view_name, (SELECT count(*) FROM stg_orders) AS row_count
UNION ALL
SELECT 'stg_customers' AS view_name, (SELECT count(*) FROM stg_customers) AS row_count
UNION ALL
SELECT 'stg_order_items' AS view_name, (SELECT count(*) FROM stg_order_items) AS row_count
UNION ALL
SELECT 'stg_products' AS view_name, (SELECT count(*) FROM stg_products) AS row_count
UNION ALL
SELECT 'stg_sellers' AS view_name, (SELECT count(*) FROM stg_sellers) AS row_count
UNION ALL
SELECT 'stg_order_payments' AS view_name, (SELECT count(*) FROM stg_order_payments) AS row_count
UNION ALL
SELECT 'stg_order_reviews' AS view_name, (SELECT count(*) FROM stg_order_reviews) AS row_count
UNION ALL
SELECT 'stg_geolocation' AS view_name, (SELECT count(*) FROM stg_geolocation) AS row_count
UNION ALL
SELECT 'fct_orders' AS view_name, (SELECT count(*) FROM fct_orders) AS row_count
UNION ALL
SELECT 'fct_order_items' AS view_name, (SELECT count(*) FROM fct_order_items) AS row_count
UNION ALL
SELECT 'dim_date' AS view_name, (SELECT count(*) FROM dim_date) AS row_count
UNION ALL
SELECT 'fct_customer_value' AS view_name, (SELECT count(*) FROM fct_customer_value) AS row_count
UNION ALL
SELECT 'fct_cohort_retention' AS view_name, (SELECT count(*) FROM fct_cohort_retention) AS row_count
