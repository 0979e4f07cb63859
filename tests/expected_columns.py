"""Output columns and Spark types of every published query, in order."""

EXPECTED_COLUMNS = {
    "raw_csv_import": "table_name string, column_name string, rows_loaded bigint, filled_values bigint, text_bytes bigint",
    "grain_repair": "table_name string, rows_read bigint, repeats_dropped bigint, rows_set_aside bigint, rows_kept bigint",
    "dim_customer_history": "customer_unique_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, customer_zip_code_prefix string, customer_state string, customer_segment string",
    "repurchase_probability": "customer_unique_id string, orders_before bigint, reordered int, probability double",
    "product_recommendations": "product_id string, recommendation_rank int, recommended_product_id string, shared_buyers bigint, similarity double",
    "revenue_reconciliation": "purchase_month date, order_fact_revenue decimal(38,2), item_fact_revenue decimal(38,2), single_count_revenue decimal(38,2), order_fact_excess decimal(38,2), item_fact_excess decimal(38,2)",
    "daily_order_backlog": "date_day date, orders_placed bigint, orders_arrived bigint, open_orders bigint, overdue_orders bigint",
    "review_comment_terms": "word string, reviews_count bigint, low_score_count bigint, low_score_share_pct decimal(20,2), avg_score decimal(20,2)",
    "approx_distinct_customers_by_month": "purchase_month date, approx_customers bigint",
    "approx_order_value_percentiles": "purchase_month date, orders bigint, p50 decimal(38,2), p90 decimal(38,2), p99 decimal(38,2)",
    "approx_top_products": "product_id string, est_items bigint",
    "category_cross_sell_lift": "category_a string, category_b string, orders_together bigint, orders_with_a bigint, orders_with_b bigint, orders_with_any bigint, expected_together decimal(20,2), lift decimal(20,2)",
    "installment_plan_mix": "max_payment_installments int, orders bigint, share_of_orders_pct decimal(20,2), net_revenue decimal(38,2), total_payment_value decimal(38,2), avg_order_value decimal(20,2)",
    "repeat_purchase_interval_by_cohort": "cohort_month date, cohort_size bigint, repeat_customers bigint, repeat_share_pct decimal(20,2), avg_days_to_second decimal(20,2), median_days_to_second decimal(20,2)",
    "review_score_by_delivery_delay": "delay_band string, delivered_orders bigint, reviewed_orders bigint, reviews bigint, avg_score decimal(20,2), low_score_share_pct decimal(20,2)",
    "seller_shipping_timeliness": "seller_id string, seller_state string, delivered_items bigint, handed_items bigint, late_items bigint, late_share_pct decimal(20,2), avg_late_days decimal(20,2)",
    "customer_state_delivery_gap": "customer_state string, delivered_orders bigint, late_orders bigint, late_share_pct decimal(20,2), avg_days_vs_estimate decimal(20,2), max_days_late int",
    "seller_dispatch_lead_time": "seller_id string, seller_state string, delivered_orders bigint, timed_orders bigint, handover_before_approval bigint, avg_lead_hours decimal(20,2), median_lead_hours decimal(20,2)",
    "category_delivery_gap_by_month": "purchase_month date, product_category_name string, delivered_orders bigint, late_orders bigint, late_share_pct decimal(20,2), avg_days_vs_estimate decimal(20,2)",
    "customer_second_order_category": "product_category_name string, repeat_customers bigint, stayed bigint, stay_share_pct decimal(20,2)",
    "seller_review_scores": "seller_id string, seller_state string, delivered_orders bigint, reviewed_orders bigint, reviewed_share_pct decimal(20,2), reviews bigint, avg_score decimal(20,2), low_score_share_pct decimal(20,2)",
    "product_return_buyers": "product_id string, buyers bigint, return_buyers bigint, return_share_pct decimal(20,2)",
    "calendar_sales": "date_day date, delivered_orders bigint, net_revenue decimal(38,2), gross_profit decimal(38,2)",
    "canceled_revenue_by_category": "product_category_name string, canceled_items bigint, canceled_orders bigint, lost_net_revenue decimal(38,2), lost_share_pct decimal(20,2)",
    "category_pairs": "category_a string, category_b string, orders_together bigint, orders_with_a bigint, orders_with_b bigint, share_of_a_pct decimal(20,2)",
    "category_performance": "product_category_name string, items_sold bigint, orders_count bigint, net_revenue decimal(38,2), gross_profit decimal(38,2), gross_margin_pct decimal(20,2), avg_item_revenue decimal(20,2)",
    "category_revenue_share": "product_category_name string, items_sold bigint, orders_count bigint, net_revenue decimal(38,2), gross_profit decimal(38,2), gross_margin_pct decimal(20,2), avg_item_revenue decimal(20,2), revenue_share_pct decimal(20,2), revenue_rank int, margin_rank int",
    "category_review_scores": "product_category_name string, reviewed_orders bigint, reviews bigint, avg_score decimal(20,2), low_score_share_pct decimal(20,2)",
    "category_yoy_growth": "year int, month_number int, product_category_name string, net_revenue decimal(38,2), prev_year_net_revenue decimal(38,2), yoy_growth_pct decimal(20,2)",
    "cohort_activity": "customer_unique_id string, cohort_month date, order_month date, month_number int",
    "cohort_retention": "cohort_month date, month_number int, active_customers bigint, cohort_size bigint, retention_rate_pct decimal(20,2)",
    "cohort_revenue_retention": "cohort_month date, month_number int, active_customers bigint, revenue decimal(38,2), first_month_revenue decimal(38,2), revenue_retention_pct decimal(20,2)",
    "cumulative_monthly_revenue": "purchase_month date, net_revenue decimal(38,2), cumulative_net_revenue decimal(38,2), ytd_net_revenue decimal(38,2)",
    "customer_cohorts": "customer_unique_id string, cohort_month date",
    "customer_kpis": "total_customers bigint, repeat_customers bigint, repeat_customer_share_pct decimal(20,2), repeat_revenue_share_pct decimal(20,2), avg_revenue_per_customer decimal(20,2), avg_orders_per_customer decimal(20,2)",
    "customer_months": "customer_unique_id string, order_month date",
    "customer_order_gaps": "customer_unique_id string, order_id string, purchase_date date, order_sequence int, days_since_previous int",
    "customer_rfm_segments": "customer_unique_id string, recency_days int, frequency bigint, monetary decimal(38,2), r_score int, f_score int, m_score int, rfm_code string",
    "customer_segments": "attribute string, segment_value string, total_customers bigint, repeat_customers bigint, repeat_customer_share_pct decimal(20,2), repeat_revenue_share_pct decimal(20,2), avg_revenue_per_customer decimal(20,2), avg_orders_per_customer decimal(20,2)",
    "customer_value": "customer_unique_id string, first_purchase_date date, last_purchase_date date, orders_count bigint, is_repeat_customer int, customer_lifetime_days int, net_revenue decimal(38,2), avg_order_value decimal(20,2)",
    "dashboard_refresh": "dataset_name string, row_count bigint",
    "data_quality_report": "report string, check_name string, value bigint",
    "delivery_timeliness": "purchase_month date, delivered_orders bigint, late_orders bigint, on_time_pct decimal(20,2), avg_delivery_days decimal(20,2)",
    "dim_date": "date_day date, year int, month_number int, month_name string, month_start date, quarter int, day_of_week int",
    "category_price_bands": "product_category_name string, price_band string, items_sold bigint, gross_item_revenue decimal(38,2), total_discount_amount decimal(38,2), net_revenue decimal(38,2), gross_profit decimal(38,2), discount_pct decimal(20,2), gross_margin_pct decimal(20,2)",
    "discount_band_performance": "discount_band string, items_sold bigint, net_revenue decimal(38,2), total_discount_amount decimal(38,2), gross_profit decimal(38,2), gross_margin_pct decimal(20,2)",
    "dq_date_logic": "check_name string, value bigint",
    "dq_date_range": "min_purchase_date timestamp_ntz, max_purchase_date timestamp_ntz, min_customer_delivery_date timestamp_ntz, max_customer_delivery_date timestamp_ntz, min_estimated_delivery_date timestamp_ntz, max_estimated_delivery_date timestamp_ntz",
    "dq_duplicate_keys": "table_name string, key_value string, rows bigint, distinct_rows bigint",
    "dq_failing_rows": "table_name string, check_name string, key1 string, key2 string",
    "dq_geolocation_conflicts": "zip_code_prefix string, rows bigint, distinct_cities bigint, distinct_states bigint, chosen_city string, chosen_state string",
    "dq_grain_counts": "check_name string, value bigint",
    "dq_money": "check_name string, value bigint",
    "dq_orphans": "check_name string, value bigint",
    "dq_status_distribution": "order_status string, orders_count bigint, share_pct decimal(20,2)",
    "executive_overview": "total_orders bigint, delivered_orders bigint, canceled_orders bigint, cancellation_rate_pct decimal(20,2), net_revenue decimal(38,2), gross_item_revenue decimal(38,2), total_discount_amount decimal(38,2), total_freight_value decimal(38,2), aov decimal(20,2)",
    "executive_scorecard": "net_revenue decimal(38,2), delivered_orders bigint, aov decimal(20,2), gross_profit decimal(38,2), gross_margin_pct decimal(20,2), cancellation_rate_pct decimal(20,2)",
    "fct_cohort_retention": "cohort_month date, month_number int, active_customers bigint, cohort_size bigint, retention_rate_pct decimal(20,2)",
    "fct_customer_value": "customer_unique_id string, first_purchase_date date, cohort_month date, last_purchase_date date, orders_count bigint, is_repeat_customer int, customer_type string, customer_lifetime_days int, net_revenue decimal(38,2), avg_order_value decimal(20,2), customer_segment string, customer_age_group string, customer_state string",
    "fct_order_items": "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2), discount_rate decimal(8,4), discount_amount decimal(20,2), net_item_revenue decimal(20,2), order_status string, purchase_date date, purchase_month date, is_delivered int, is_canceled int, product_category_name string, product_name string, product_brand string, cost decimal(12,2), product_weight_kg decimal(20,2), product_volume_cm3 decimal(20,2), seller_city string, seller_state string, seller_age_group string, gross_profit decimal(20,2)",
    "fct_orders": "order_id string, customer_id string, order_status string, purchase_date date, purchase_month date, is_delivered int, is_canceled int, customer_unique_id string, customer_age_group string, customer_city string, customer_state string, customer_segment string, items_count bigint, products_count bigint, sellers_count bigint, gross_item_revenue decimal(38,2), total_discount_amount decimal(38,2), net_item_revenue decimal(38,2), total_freight_value decimal(38,2), payment_parts_count bigint, total_payment_value decimal(38,2), max_payment_installments int, review_score int, has_review_comment int, review_answer_days decimal(20,2)",
    "freight_share_by_state": "seller_state string, items_sold bigint, net_revenue decimal(38,2), freight_value decimal(38,2), freight_share_pct decimal(20,2), avg_freight_per_item decimal(20,2)",
    "full_refresh": "total_orders bigint, delivered_orders bigint, canceled_orders bigint, cancellation_rate_pct decimal(20,2), net_revenue decimal(38,2), gross_item_revenue decimal(38,2), total_discount_amount decimal(38,2), total_freight_value decimal(38,2), aov decimal(20,2)",
    "incremental_month_refresh": "purchase_month date, total_orders bigint, delivered_orders bigint, canceled_orders bigint, cancellation_rate_pct decimal(20,2), net_revenue decimal(38,2), gross_item_revenue decimal(38,2), total_discount_amount decimal(38,2), total_freight_value decimal(38,2), aov decimal(20,2)",
    "keyed_layout": "table_name string, layout_key string, rows_stored bigint",
    "layered_views": "view_name string, row_count bigint",
    "mart_build": "mart_name string, row_count bigint",
    "mart_export": "mart_name string, purchase_month date, rows_written bigint",
    "metrics_refresh": "metric_name string, row_count bigint",
    "monthly_category_performance": "purchase_month date, product_category_name string, items_sold bigint, orders_count bigint, net_revenue decimal(38,2), gross_profit decimal(38,2), gross_margin_pct decimal(20,2), avg_item_revenue decimal(20,2)",
    "monthly_category_share": "purchase_month date, product_category_name string, items_sold bigint, orders_count bigint, net_revenue decimal(38,2), monthly_total_revenue decimal(38,2), category_revenue_share_pct decimal(20,2), category_rank_by_revenue int, gross_profit decimal(38,2), gross_margin_pct decimal(20,2), avg_item_revenue decimal(20,2)",
    "monthly_sales": "purchase_month date, total_orders bigint, delivered_orders bigint, canceled_orders bigint, cancellation_rate_pct decimal(20,2), net_revenue decimal(38,2), gross_item_revenue decimal(38,2), total_discount_amount decimal(38,2), total_freight_value decimal(38,2), aov decimal(20,2)",
    "new_vs_returning_monthly": "purchase_month date, active_customers bigint, new_customers bigint, returning_customers bigint, new_net_revenue decimal(38,2), returning_net_revenue decimal(38,2)",
    "order_items_agg": "order_id string, items_count bigint, products_count bigint, sellers_count bigint, gross_item_revenue decimal(38,2), total_discount_amount decimal(38,2), net_item_revenue decimal(38,2), total_freight_value decimal(38,2)",
    "order_size_distribution": "items_count bigint, orders bigint, share_of_orders_pct decimal(20,2), net_revenue decimal(38,2), avg_order_value decimal(20,2)",
    "payment_reconciliation": "order_id string, due decimal(38,2), paid decimal(38,2), difference decimal(38,2), status string",
    "payment_type_mix": "payment_type string, payment_rows bigint, orders_count bigint, total_value decimal(38,2), value_share_pct decimal(20,2), avg_installments decimal(20,2)",
    "raw_file_load": "table_name string, rows_loaded bigint",
    "raw_table_refresh": "table_name string, rows_stored bigint, columns_stored int",
    "repeat_customer_contribution": "customer_type string, customers_count bigint, customers_share_pct decimal(20,2), net_revenue decimal(38,2), revenue_share_pct decimal(20,2), avg_customer_aov decimal(20,2)",
    "retention_curve": "month_number int, active_customers bigint, eligible_customers bigint, retention_rate_pct decimal(20,2)",
    "retention_matrix": "cohort_month date, cohort_size bigint, m0 decimal(20,2), m1 decimal(20,2), m2 decimal(20,2), m3 decimal(20,2), m4 decimal(20,2), m5 decimal(20,2), m6 decimal(20,2), m7 decimal(20,2), m8 decimal(20,2), m9 decimal(20,2), m10 decimal(20,2), m11 decimal(20,2), m12 decimal(20,2)",
    "revenue_seasonality": "month_number int, product_category_name string, net_revenue decimal(38,2), month_total_revenue decimal(38,2), category_revenue_share_pct decimal(20,2)",
    "revenue_seasonality_model": "term string, coefficient double",
    "review_response_times": "review_month date, reviews bigint, answered bigint, avg_answer_days decimal(20,2), within_two_days_pct decimal(20,2), answered_before_created bigint",
    "seller_performance": "seller_id string, seller_state string, items_sold bigint, orders_count bigint, net_revenue decimal(38,2), gross_profit decimal(38,2), gross_margin_pct decimal(20,2), avg_item_revenue decimal(20,2)",
    "state_sales": "customer_state string, total_orders bigint, delivered_orders bigint, canceled_orders bigint, cancellation_rate_pct decimal(20,2), net_revenue decimal(38,2), gross_item_revenue decimal(38,2), total_discount_amount decimal(38,2), total_freight_value decimal(38,2), aov decimal(20,2)",
    "state_to_state_flows": "seller_state string, customer_state string, items_sold bigint, orders_count bigint, net_revenue decimal(38,2), freight_value decimal(38,2)",
    "stg_customers": "customer_id string, customer_unique_id string, customer_name string, customer_gender string, customer_age int, customer_age_group string, customer_zip_code_prefix string, customer_city string, customer_state string, customer_segment string",
    "stg_geolocation": "zip_code_prefix string, avg_lat decimal(20,8), avg_lng decimal(20,8), geolocation_city string, geolocation_state string",
    "stg_order_items": "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2), discount_rate decimal(8,4), discount_amount decimal(20,2), net_item_revenue decimal(20,2)",
    "stg_order_payments": "order_id string, payment_parts_count bigint, total_payment_value decimal(38,2), max_payment_installments int",
    "stg_order_reviews": "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz, has_review_comment int, review_answer_days decimal(20,2)",
    "stg_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, purchase_date date, purchase_month date, is_delivered int, is_canceled int",
    "stg_products": "product_id string, product_category_name string, product_name string, product_brand string, product_weight_g decimal(12,2), product_length_cm decimal(12,2), product_height_cm decimal(12,2), product_width_cm decimal(12,2), cost decimal(12,2), price decimal(12,2), product_weight_kg decimal(20,2), product_volume_cm3 decimal(20,2)",
    "stg_sellers": "seller_id string, seller_company_name string, seller_contact_name string, seller_contact_gender string, seller_contact_age int, seller_age_group string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "streaming_item_quality": "check_name string, value bigint",
    "streaming_monthly_sales": "purchase_month date, items_sold bigint, net_revenue decimal(38,2)",
    "streaming_order_status": "order_id string, rows_seen bigint, is_delivered int, is_canceled int, first_purchase_timestamp timestamp_ntz, delivered_customer_date timestamp_ntz",
    "top_products_by_month": "purchase_month date, product_id string, product_name string, net_revenue decimal(38,2), items_sold bigint, product_rank int",
    "zip_geo_sales": "customer_zip_code_prefix string, delivered_orders bigint, net_revenue decimal(38,2), avg_lat decimal(20,8), avg_lng decimal(20,8), geolocation_city string, geolocation_state string",
    "category_revenue_forecast": "product_category_name string, purchase_month date, actual_revenue decimal(38,2), forecast_revenue double",
    "customer_identity_links": "customer_id string, person_id string, person_records bigint, known_ids bigint",
    "personal_data_expiry": "customer_id string, customer_unique_id string, customer_name string, customer_gender string, customer_age int, customer_zip_code_prefix string, customer_city string, customer_state string, customer_segment string",
    "raw_table_profile": "table_name string, column_name string, rows_count bigint, null_count bigint, distinct_count bigint, min_value string, max_value string, top_value string, top_count bigint",
    "regional_shipping_distance": "customer_state string, items_sold bigint, located_items bigint, avg_freight double, avg_distance_km double, avg_nearest_km double",
    "sales_cube": "by_month int, by_category int, by_state int, purchase_month date, product_category_name string, customer_state string, items_sold bigint, orders_count bigint, customers_count bigint, net_revenue decimal(38,2), gross_profit decimal(38,2)",
    "trailing_year_customers": "purchase_month date, active_customers bigint, new_customers bigint, returned_customers bigint, lost_customers bigint, churn_rate_pct decimal(20,2)",
}
