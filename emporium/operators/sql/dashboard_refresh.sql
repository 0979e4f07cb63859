SELECT 'executive_scorecard' AS dataset_name, CAST(1 AS BIGINT) AS row_count
UNION ALL
SELECT 'category_revenue_share', (SELECT count(*) FROM item_measures_by_category)
UNION ALL
SELECT 'revenue_seasonality', (SELECT count(*) FROM (SELECT DISTINCT month(purchase_date), product_category_name FROM fct_order_items WHERE is_delivered = 1))
UNION ALL
SELECT 'customer_kpis', CAST(1 AS BIGINT)
UNION ALL
SELECT 'customer_segments_by_customer_segment', (SELECT count(DISTINCT coalesce(customer_segment, '\x00null')) FROM fct_customer_value)
UNION ALL
SELECT 'customer_segments_by_customer_age_group', (SELECT count(DISTINCT coalesce(customer_age_group, '\x00null')) FROM fct_customer_value)
UNION ALL
SELECT 'customer_segments_by_customer_state', (SELECT count(DISTINCT coalesce(customer_state, '\x00null')) FROM fct_customer_value)
UNION ALL
SELECT 'retention_matrix', (SELECT count(DISTINCT cohort_month) FROM fct_cohort_retention)
UNION ALL
SELECT 'retention_curve', (SELECT count(*) FROM (SELECT DISTINCT t.k FROM fct_cohort_retention AS c, (SELECT max(order_month) AS last_month FROM customer_months) AS b, range(1, 13) AS t(k) WHERE c.month_number = 0 AND date_add(c.cohort_month, to_months(CAST(t.k AS INTEGER))) <= b.last_month))
UNION ALL
SELECT 'calendar_sales', (SELECT count(*) FROM dim_date)
