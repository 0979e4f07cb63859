"""Published queries: each takes a Spark session and the folder holding the raw exports.

Every function reads the eight raw tables found in ``data_dir`` (one
``<table>.parquet`` file or folder each), builds the layers it needs and
returns a lazy DataFrame. Jobs that store results write them under the
shared storage folder of the session (see ``emporium.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import (
    analytics, approx, cube, dashboard, forecast, insights, marts, metrics, persons, profile, quality, recommendations, seasonality, shipping,
)
from emporium.plans import csv_import, expiry, refresh, repair
from emporium.plans.warehouse import Warehouse
from emporium.session import store_root
from emporium.sources.raw import RawTables, table_path
from emporium.streaming import jobs as streaming


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.read(spark, data_dir)


# --- staging ----------------------------------------------------------------


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with purchase day and month and delivered/canceled flags."""
    return _wh(spark, data_dir).stg_orders


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records with an age band."""
    return _wh(spark, data_dir).stg_customers


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item rows with discount amount and net revenue."""
    return _wh(spark, data_dir).stg_order_items


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product listings with weight in kg and volume in cm3."""
    return _wh(spark, data_dir).stg_products


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller rows with the contact's age band."""
    return _wh(spark, data_dir).stg_sellers


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment parts rolled up per order."""
    return _wh(spark, data_dir).stg_order_payments


def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a has-comment flag and answer time in days."""
    return _wh(spark, data_dir).stg_order_reviews


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zip prefix with mean coordinates, city and state."""
    return _wh(spark, data_dir).stg_geolocation


# --- marts ------------------------------------------------------------------


def order_items_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order item totals."""
    return _wh(spark, data_dir).order_items_agg


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact."""
    return _wh(spark, data_dir).fct_orders


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item fact."""
    return _wh(spark, data_dir).fct_order_items


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar between the first and last purchase."""
    return _wh(spark, data_dir).dim_date


def fct_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person value over delivered orders."""
    return _wh(spark, data_dir).fct_customer_value


def customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct months with a delivered order per person."""
    return _wh(spark, data_dir).customer_months


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first delivered month."""
    return _wh(spark, data_dir).customer_cohorts


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active months tagged with cohort and month offset."""
    return _wh(spark, data_dir).cohort_activity


def fct_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active persons, cohort size and retention per cohort and offset."""
    return _wh(spark, data_dir).fct_cohort_retention


# --- metrics ----------------------------------------------------------------


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline order counts, cancellation rate, revenue sums and AOV."""
    return metrics.executive_overview(_wh(spark, data_dir).fct_orders)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline measures per purchase month."""
    return metrics.monthly_sales(_wh(spark, data_dir).fct_orders)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item measures per category."""
    return metrics.category_performance(_wh(spark, data_dir).fct_order_items)


def monthly_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item measures per month and category."""
    return metrics.monthly_category_performance(_wh(spark, data_dir).fct_order_items)


def monthly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category share and rank within each month."""
    return metrics.monthly_category_share(_wh(spark, data_dir).fct_order_items)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person value, orders without a person kept as one group."""
    return metrics.customer_value(_wh(spark, data_dir).fct_orders)


def repeat_customer_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time versus repeat buyers."""
    return metrics.repeat_customer_contribution(metrics.customer_value(_wh(spark, data_dir).fct_orders))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention straight from the orders."""
    return metrics.cohort_retention(_wh(spark, data_dir).customer_orders)


# --- dashboard --------------------------------------------------------------


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures from both facts."""
    wh = _wh(spark, data_dir)
    return dashboard.executive_scorecard(wh.fct_orders, wh.fct_order_items)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares of revenue with revenue and margin ranks."""
    return dashboard.category_revenue_share(_wh(spark, data_dir).fct_order_items)


def revenue_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by calendar month of year and category."""
    return dashboard.revenue_seasonality(_wh(spark, data_dir).fct_order_items)


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer totals, repeat shares and averages."""
    return dashboard.customer_kpis(_wh(spark, data_dir).fct_customer_value)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer KPIs per segment, age group and state."""
    return dashboard.customer_segments(_wh(spark, data_dir).fct_customer_value)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-by-offset retention matrix for offsets 0 to 12."""
    return dashboard.retention_matrix(_wh(spark, data_dir).fct_cohort_retention)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled retention at offsets 1 to 12 over eligible cohorts."""
    return dashboard.retention_curve(_wh(spark, data_dir).fct_cohort_retention)


def calendar_sales(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily delivered orders, revenue and profit, empty days included."""
    wh = _wh(spark, data_dir)
    return dashboard.calendar_sales(wh.dim_date, wh.fct_orders, wh.fct_order_items, start, end)


# --- quality ----------------------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables.read(spark, data_dir)


def dq_grain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and distinct grain-key counts."""
    return quality.dq_grain_counts(_raw(spark, data_dir))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows without a parent."""
    return quality.dq_orphans(_raw(spark, data_dir))


def dq_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per status."""
    return quality.dq_status_distribution(_raw(spark, data_dir))


def dq_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and out-of-range money values."""
    return quality.dq_money(_raw(spark, data_dir))


def dq_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest lifecycle timestamps."""
    return quality.dq_date_range(_raw(spark, data_dir))


def dq_date_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with out-of-order lifecycle timestamps."""
    return quality.dq_date_logic(_raw(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grain keys found in more than one row."""
    return quality.dq_duplicate_keys(_raw(spark, data_dir))


def dq_geolocation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip prefixes whose rows disagree on city or state."""
    return quality.dq_geolocation_conflicts(_raw(spark, data_dir).geolocation)


# --- further analyses -------------------------------------------------------


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item measures per seller."""
    wh = _wh(spark, data_dir)
    return analytics.seller_performance(wh.fct_order_items, wh.stg_sellers)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows, orders, value and installments per payment type."""
    return analytics.payment_type_mix(_raw(spark, data_dir).order_payments)


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores and low-score share per category."""
    wh = _wh(spark, data_dir)
    return analytics.category_review_scores(wh.fct_order_items, wh.raw.order_reviews)


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time rate and average delivery days per purchase month."""
    return analytics.delivery_timeliness(_raw(spark, data_dir).shop_orders)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payments against its item revenue plus freight."""
    wh = _wh(spark, data_dir)
    return analytics.payment_reconciliation(wh.order_items_agg, wh.stg_order_payments)


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per person."""
    return analytics.customer_rfm_segments(_wh(spark, data_dir).fct_customer_value)


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year revenue growth per category and month."""
    return analytics.category_yoy_growth(metrics.monthly_category_performance(_wh(spark, data_dir).fct_order_items))


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with running and year-to-date totals."""
    return analytics.cumulative_monthly_revenue(metrics.monthly_sales(_wh(spark, data_dir).fct_orders))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort revenue per month offset relative to the first month."""
    wh = _wh(spark, data_dir)
    return analytics.cohort_revenue_retention(wh.fct_orders, wh.fct_cohort_retention)


def review_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review answer speed per month of review creation."""
    return analytics.review_response_times(_wh(spark, data_dir).stg_order_reviews)


def state_to_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered flows from seller state to customer state."""
    wh = _wh(spark, data_dir)
    items = marts.fct_order_items(
        wh.stg_order_items, wh.stg_orders, wh.stg_products, wh.stg_sellers, extra_order_columns=("customer_id",)
    )
    return analytics.state_to_state_flows(items, wh.stg_customers)


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories bought together in delivered orders."""
    return analytics.category_pairs(_wh(spark, data_dir).fct_order_items)


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item measures per discount band."""
    return analytics.discount_band_performance(_wh(spark, data_dir).fct_order_items)


def category_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item measures per category and list-price band."""
    return analytics.category_price_bands(_wh(spark, data_dir).fct_order_items)


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's delivered orders numbered in time, with days since the previous."""
    return analytics.customer_order_gaps(_wh(spark, data_dir).customer_orders)


def new_vs_returning_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active persons and revenue, new versus returning."""
    return analytics.new_vs_returning_monthly(_wh(spark, data_dir).fct_orders)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products per month, ties included."""
    wh = _wh(spark, data_dir)
    return analytics.top_products_by_month(wh.fct_order_items, wh.stg_products)


def freight_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight relative to revenue per seller state."""
    return analytics.freight_share_by_state(_wh(spark, data_dir).fct_order_items)


def canceled_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lost to cancellations per category."""
    return analytics.canceled_revenue_by_category(_wh(spark, data_dir).fct_order_items)


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and revenue by items per order."""
    return analytics.order_size_distribution(_wh(spark, data_dir).fct_orders)


def state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline order measures per customer state."""
    return analytics.state_sales(_wh(spark, data_dir).fct_orders)


def zip_geo_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and revenue per customer zip prefix with coordinates."""
    wh = _wh(spark, data_dir)
    orders = marts.fct_orders(
        wh.stg_orders, wh.stg_customers, wh.order_items_agg, wh.stg_order_payments, wh.stg_order_reviews,
        extra_customer_columns=("customer_zip_code_prefix",),
    )
    return analytics.zip_geo_sales(orders, wh.stg_geolocation)


# --- approximate answers and models -----------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct persons with a delivered order per month."""
    return approx.approx_distinct_customers_by_month(_wh(spark, data_dir).customer_orders)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order revenue percentiles per month."""
    return approx.approx_order_value_percentiles(_wh(spark, data_dir).fct_orders)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding a large share of delivered item rows."""
    return approx.approx_top_products(_wh(spark, data_dir).fct_order_items)


def revenue_seasonality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend plus month-of-year model of monthly revenue."""
    return seasonality.revenue_seasonality_model(metrics.monthly_sales(_wh(spark, data_dir).fct_orders))


# --- stored jobs ------------------------------------------------------------


def raw_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eight exports with declared schemas into typed tables."""
    return refresh.raw_file_load(spark, data_dir, store_root(spark, data_dir, "raw_file_load"))


def raw_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each raw table as raw_<table>, replacing earlier contents."""
    return refresh.raw_table_refresh(_raw(spark, data_dir), store_root(spark, data_dir, "raw_table_refresh"))


def keyed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw tables bucketed by their join keys."""
    return refresh.keyed_layout(_raw(spark, data_dir), store_root(spark, data_dir, "keyed_layout"))


def layered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging and mart relations as named views."""
    return refresh.layered_views(_wh(spark, data_dir))


def mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five marts, the facts split by purchase month."""
    return refresh.mart_export(_wh(spark, data_dir), store_root(spark, data_dir, "mart_export"))


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the five marts."""
    return refresh.mart_build(_wh(spark, data_dir), store_root(spark, data_dir, "mart_build"))


def metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the eight metric result sets."""
    root = store_root(spark, data_dir, "metrics_refresh")
    return refresh.metrics_refresh(refresh.stored_marts(_wh(spark, data_dir), f"{root}/marts"), f"{root}/metrics")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the ten dashboard datasets."""
    root = store_root(spark, data_dir, "dashboard_refresh")
    return refresh.dashboard_refresh(refresh.stored_marts(_wh(spark, data_dir), f"{root}/marts"), f"{root}/dashboard")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store all 40 raw-layer checks."""
    return refresh.data_quality_job(_raw(spark, data_dir), store_root(spark, data_dir, "data_quality_report"))


def dq_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one row per failed money or date-order check."""
    return refresh.failing_rows_job(_raw(spark, data_dir), store_root(spark, data_dir, "dq_failing_rows"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from raw files to dashboard tables; returns the stored overview."""
    return refresh.full_refresh(spark, data_dir, store_root(spark, data_dir, "full_refresh"))


def raw_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables as CSV exports and load them from there; report every column's rows, values and bytes."""
    root = store_root(spark, data_dir, "raw_csv_import")
    csv_import.write_csv_exports(_raw(spark, data_dir), f"{root}/exports")
    return csv_import.import_csv(spark, f"{root}/exports", f"{root}/tables")


def grain_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store seven raw tables with one row per key, and the conflicting rows apart from them."""
    return repair.grain_repair(_raw(spark, data_dir), store_root(spark, data_dir, "grain_repair"))


def personal_data_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customers and reviews without the personal data of people who have not ordered for three years."""
    raw = _raw(spark, data_dir)
    return expiry.personal_data_expiry(raw.shop_orders, raw.customers, raw.order_reviews, store_root(spark, data_dir, "personal_data_expiry"))


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and column: missing, distinct, smallest, largest and most frequent values."""
    return profile.raw_table_profile(_raw(spark, data_dir))


# --- follow-up analyses --------------------------------------------------------


def seller_shipping_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: delivered items handed to the carrier after the shipping limit, and the mean delay."""
    wh = _wh(spark, data_dir)
    return insights.seller_shipping_timeliness(wh.fct_order_items, wh.raw.shop_orders, wh.stg_sellers)


def review_score_by_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review scores by how many days the delivery came before or after the estimate."""
    raw = _raw(spark, data_dir)
    return insights.review_score_by_delivery_delay(raw.shop_orders, raw.order_reviews)


def installment_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, revenue and order value by the longest installment plan."""
    return insights.installment_plan_mix(_wh(spark, data_dir).fct_orders)


def repeat_purchase_interval_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-order month: persons who bought again, and the days to their second order."""
    return insights.repeat_purchase_interval_by_cohort(_wh(spark, data_dir).customer_orders)


def category_cross_sell_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs with their expected co-purchase count and lift over independence."""
    return insights.category_cross_sell_lift(_wh(spark, data_dir).fct_order_items)


def customer_state_delivery_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: late share and mean days against the delivery estimate."""
    wh = _wh(spark, data_dir)
    return insights.customer_state_delivery_gap(wh.fct_orders, wh.raw.shop_orders)


def seller_dispatch_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: mean and median hours from payment approval to carrier handover."""
    wh = _wh(spark, data_dir)
    return insights.seller_dispatch_lead_time(wh.fct_order_items, wh.raw.shop_orders, wh.stg_sellers)


def category_delivery_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month and category: late share and mean days against the delivery estimate."""
    wh = _wh(spark, data_dir)
    return insights.category_delivery_gap_by_month(wh.fct_order_items, wh.raw.shop_orders)


def customer_second_order_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of a repeat buyer's first order: how often the second order holds it too."""
    wh = _wh(spark, data_dir)
    return insights.customer_second_order_category(wh.fct_orders, wh.fct_order_items)


def seller_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: reviewed share of delivered orders, review score level and low-score share."""
    wh = _wh(spark, data_dir)
    return insights.seller_review_scores(wh.fct_order_items, wh.raw.order_reviews, wh.stg_sellers)


def product_return_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: buyers, and buyers who bought it in two or more delivered orders."""
    wh = _wh(spark, data_dir)
    return insights.product_return_buyers(wh.fct_order_items, wh.fct_orders)


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: orders placed, arrived, still on their way, and overdue."""
    wh = _wh(spark, data_dir)
    return insights.daily_order_backlog(wh.raw.shop_orders, wh.dim_date)


def review_comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word of the review comments: how often it comes with a low score."""
    return insights.review_comment_terms(_raw(spark, data_dir).order_reviews)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: how far repeated rows inflate the revenue of the order and item facts."""
    wh = _wh(spark, data_dir)
    return insights.revenue_reconciliation(metrics.monthly_sales(wh.fct_orders), wh.fct_order_items, wh.stg_orders, wh.stg_order_items)


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: periods of unchanged zip prefix, state and segment."""
    raw = _raw(spark, data_dir)
    return persons.dim_customer_history(raw.shop_orders, raw.customers)


def repurchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer of a year ago: the predicted chance of another order within a year, and the outcome."""
    raw = _raw(spark, data_dir)
    return persons.repurchase_probability(raw.shop_orders, raw.customers)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the ten products whose buyers overlap most with its own."""
    raw = _raw(spark, data_dir)
    return recommendations.product_recommendations(raw.shop_orders, raw.order_items, raw.customers)


def trailing_year_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: persons who bought in the last twelve months, and those gained, won back and lost."""
    return persons.trailing_year_customers(_wh(spark, data_dir).customer_orders)


def customer_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer record: the person behind it, found through shared ids, names and zip prefixes."""
    return persons.customer_identity_links(_raw(spark, data_dir).customers)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals for every combination of month, category and customer state."""
    wh = _wh(spark, data_dir)
    return cube.sales_cube(wh.fct_order_items, wh.raw.shop_orders, wh.raw.customers)


def regional_shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: how far items travel, and how far from the nearest seller of the product."""
    wh = _wh(spark, data_dir)
    return shipping.regional_shipping_distance(wh.fct_order_items, wh.raw.shop_orders, wh.raw.customers, wh.raw.sellers, wh.stg_geolocation)


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: next year's monthly revenue, and last year's beside what the same method expected."""
    return forecast.category_revenue_forecast(metrics.monthly_category_performance(_wh(spark, data_dir).fct_order_items))


# --- streaming ----------------------------------------------------------------


def streaming_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order status state kept while order rows stream in."""
    root = store_root(spark, data_dir, "streaming_order_status")
    streaming.run_order_status(spark, table_path(data_dir, "shop_orders"), root)
    return streaming.current_order_status(spark, f"{root}/order_status_updates")


def streaming_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running delivered item sales per month while item rows stream in."""
    root = store_root(spark, data_dir, "streaming_monthly_sales")
    streaming.run_monthly_sales(spark, table_path(data_dir, "order_items"), _raw(spark, data_dir).shop_orders, root)
    return streaming.stored_monthly_sales(spark, root)


def streaming_item_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running item money check counts while item rows stream in."""
    root = store_root(spark, data_dir, "streaming_item_quality")
    streaming.run_item_quality(spark, table_path(data_dir, "order_items"), root)
    return streaming.stored_item_quality(spark, root)
