"""Laws that tie the marts and metrics together, checked on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shop_tables import data_dir
from emporium.operators import analytics, dashboard, metrics
from emporium.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.read(spark, data_dir("sf0.01"))


def test_retention_starts_at_100_and_never_exceeds_it(wh):
    r = wh.fct_cohort_retention
    assert r.where("month_number = 0 AND retention_rate_pct <> 100.00").count() == 0
    assert r.where("retention_rate_pct > 100").count() == 0


def test_cohort_sizes_sum_to_persons(wh):
    sizes = wh.fct_cohort_retention.where("month_number = 0").agg(F.sum("cohort_size")).first()[0]
    assert sizes == wh.fct_customer_value.count()


def test_months_add_up_to_overview(wh):
    total = metrics.executive_overview(wh.fct_orders).first()
    months = metrics.monthly_sales(wh.fct_orders).agg(
        F.sum("total_orders"), F.sum("delivered_orders"), F.sum("net_revenue")
    ).first()
    assert tuple(months) == (total["total_orders"], total["delivered_orders"], total["net_revenue"])
    states = analytics.state_sales(wh.fct_orders).agg(F.sum("total_orders"), F.sum("net_revenue")).first()
    assert tuple(states) == (total["total_orders"], total["net_revenue"])
    sizes = analytics.order_size_distribution(wh.fct_orders).agg(F.sum("orders")).first()[0]
    assert sizes == total["delivered_orders"]


def test_calendar_has_no_gaps(wh):
    days = [r[0] for r in wh.dim_date.orderBy("date_day").collect()]
    assert all(b - a == dt.timedelta(days=1) for a, b in zip(days, days[1:]))


def test_segments_cover_every_person(wh):
    n = wh.fct_customer_value.count()
    per_attr = dashboard.customer_segments(wh.fct_customer_value).groupBy("attribute").agg(F.sum("total_customers"))
    assert {r[1] for r in per_attr.collect()} == {n}


def test_order_sequence_matches_order_count(wh):
    gaps = analytics.customer_order_gaps(wh.fct_orders).groupBy("customer_unique_id").agg(
        F.max("order_sequence").alias("m"))
    joined = gaps.join(wh.fct_customer_value, "customer_unique_id")
    assert joined.where("m <> orders_count").count() == 0


def test_new_buyers_sum_to_persons(wh):
    new = analytics.new_vs_returning_monthly(wh.fct_orders).agg(F.sum("new_customers")).first()[0]
    assert new == wh.fct_customer_value.count()


def test_seller_revenue_adds_up_to_category_revenue(wh):
    sellers = analytics.seller_performance(wh.fct_order_items, wh.stg_sellers).agg(F.sum("net_revenue")).first()[0]
    cats = metrics.category_performance(wh.fct_order_items).agg(F.sum("net_revenue")).first()[0]
    assert sellers == cats


def test_cumulative_revenue_ends_at_total(wh):
    last = analytics.cumulative_monthly_revenue(metrics.monthly_sales(wh.fct_orders)).orderBy(
        F.col("purchase_month").desc()).first()
    assert last["cumulative_net_revenue"] == metrics.executive_overview(wh.fct_orders).first()["net_revenue"]


def test_sorted_outputs(wh):
    cats = [r["gross_profit"] for r in metrics.category_performance(wh.fct_order_items).collect()]
    assert cats == sorted(cats, key=lambda v: (v is None, v if v is not None else 0), reverse=True)
    months = [r["purchase_month"] for r in metrics.monthly_sales(wh.fct_orders).collect()]
    assert months == sorted(months)
