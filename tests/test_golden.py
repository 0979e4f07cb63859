"""Hand-checked figures on the tiny shop in golden.py."""

import datetime as dt
from decimal import Decimal as D

import pytest

from emporium.operators import analytics, dashboard, metrics, quality
from emporium.plans.warehouse import Warehouse
from golden import GOLDEN, make_raw, ts


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(make_raw(spark, GOLDEN))


def checks(df):
    return {r["check_name"]: r["value"] for r in df.collect()}


def test_grain_counts(wh):
    c = checks(quality.dq_grain_counts(wh.raw))
    assert len(c) == 18
    assert c["order_items_distinct_order_item_key"] == 8
    assert c["customers_distinct_customer_unique_id"] == 3


def test_orphans(wh):
    c = checks(quality.dq_orphans(wh.raw))
    ones = {"orders_without_customer", "order_payments_without_order", "order_items_without_product",
            "order_items_without_seller"}
    assert c == {k: (1 if k in ones else 0) for k in c} and len(c) == 6


def test_status_distribution(wh):
    rows = [tuple(r) for r in quality.dq_status_distribution(wh.raw).collect()]
    assert rows[0] == ("delivered", 6, D("75.00"))
    assert sorted(rows[1:]) == [("canceled", 1, D("12.50")), ("shipped", 1, D("12.50"))]


def test_money_and_dates(wh):
    m = checks(quality.dq_money(wh.raw))
    ones = {"freight_value_null", "freight_value_negative", "discount_rate_null", "payment_value_less_or_equal_zero"}
    assert m == {k: (1 if k in ones else 0) for k in m} and len(m) == 12
    d = checks(quality.dq_date_logic(wh.raw))
    assert d == {"approved_before_purchase": 1, "carrier_before_purchase": 0,
                 "customer_delivery_before_purchase": 0, "customer_delivery_before_carrier": 0}


def test_report_has_forty_checks(wh):
    rows = quality.data_quality_report(wh.raw).collect()
    assert len(rows) == 40
    assert {r["report"] for r in rows} == {"grain", "orphans", "money", "date_logic"}


def test_staging(wh):
    item = wh.stg_order_items.where("order_id = 'o1' AND order_item_id = 1").first()
    assert (item["discount_amount"], item["net_item_revenue"]) == (D("1.01"), D("9.05"))
    assert wh.stg_products.where("product_id = 'p1'").first()["product_weight_kg"] == D("1.01")
    pay = wh.stg_order_payments.where("order_id = 'o1'").first()
    assert (pay["payment_parts_count"], pay["total_payment_value"], pay["max_payment_installments"]) == (2, D("115.05"), 6)
    rev = {r["review_id"]: (r["has_review_comment"], r["review_answer_days"]) for r in wh.stg_order_reviews.collect()}
    assert rev == {"r1": (1, D("1.50")), "r2": (0, D("0.01"))}
    geo = tuple(wh.stg_geolocation.first())
    assert geo == ("00501", D("40.00000002"), D("-73.00000002"), "albany", "MA")


def test_facts(wh):
    orders = wh.fct_orders.collect()
    assert len(orders) == 8 and len(wh.fct_order_items.collect()) == 8
    assert {r["order_id"] for r in orders if r["items_count"] is None} == {"o3", "o6"}


def test_dim_date(wh):
    days = {r["date_day"]: r for r in wh.dim_date.collect()}
    assert len(days) == 87
    last = days[dt.date(2023, 12, 31)]
    assert last["day_of_week"] == 0 and last["month_name"] == "December "


def test_customer_value_mart(wh):
    rows = {r["customer_unique_id"]: r for r in wh.fct_customer_value.collect()}
    assert set(rows) == {"u1", "u2"}
    u1 = rows["u1"]
    assert (u1["orders_count"], u1["customer_lifetime_days"], u1["net_revenue"], u1["avg_order_value"]) == (
        3, 60, D("159.05"), D("53.02"))
    assert (u1["customer_segment"], u1["customer_age_group"], u1["customer_state"]) == ("consumer", "under_18", "NY")
    assert (rows["u2"]["orders_count"], rows["u2"]["net_revenue"]) == (1, D("30.00"))


def test_cohort_retention(wh):
    rows = [tuple(r) for r in wh.fct_cohort_retention.collect()]
    assert rows == [(dt.date(2023, 12, 1), 0, 2, 2, D("100.00")), (dt.date(2023, 12, 1), 2, 1, 2, D("50.00"))]
    assert [tuple(r) for r in metrics.cohort_retention(wh.fct_orders).collect()] == rows


def test_executive_overview(wh):
    assert tuple(metrics.executive_overview(wh.fct_orders).first()) == (
        8, 6, 1, D("12.50"), D("239.05"), D("280.05"), D("11.01"), D("7.00"), D("39.84"))


def test_monthly_sales(wh):
    rows = {r["purchase_month"]: (r["net_revenue"], r["aov"]) for r in metrics.monthly_sales(wh.fct_orders).collect()}
    assert rows == {dt.date(2023, 12, 1): (D("139.05"), D("69.53")), dt.date(2024, 1, 1): (None, None),
                    dt.date(2024, 2, 1): (D("100.00"), D("25.00"))}


def test_category_performance_order(wh):
    rows = [tuple(r) for r in metrics.category_performance(wh.fct_order_items).collect()]
    assert rows == [
        (None, 1, 1, None, None, None, None),
        ("toys", 4, 3, D("89.05"), D("73.05"), D("82.03"), D("22.26")),
        ("electronics", 2, 2, D("150.00"), D("10.00"), D("6.67"), D("75.00")),
    ]


def test_monthly_category_share_ranks(wh):
    feb = [r for r in metrics.monthly_category_share(wh.fct_order_items).collect()
           if r["purchase_month"] == dt.date(2024, 2, 1)]
    ranks = {r["product_category_name"]: (r["category_rank_by_revenue"], r["category_revenue_share_pct"]) for r in feb}
    assert ranks == {None: (1, None), "toys": (2, D("50.00")), "electronics": (2, D("50.00"))}


def test_customer_value_keeps_null_person(wh):
    rows = {r["customer_unique_id"]: r for r in metrics.customer_value(wh.fct_orders).collect()}
    assert len(rows) == 3
    assert (rows[None]["orders_count"], rows[None]["net_revenue"], rows[None]["avg_order_value"]) == (
        2, D("50.00"), D("25.00"))


def test_repeat_contribution(wh):
    rows = [tuple(r) for r in metrics.repeat_customer_contribution(metrics.customer_value(wh.fct_orders)).collect()]
    assert rows == [
        ("repeat_customer", 2, D("66.67"), D("209.05"), D("87.45"), D("39.01")),
        ("one_time_customer", 1, D("33.33"), D("30.00"), D("12.55"), D("30.00")),
    ]


def test_scorecard_agrees_with_facts(wh):
    s = dashboard.executive_scorecard(wh.fct_orders, wh.fct_order_items).first()
    assert (s["net_revenue"], s["delivered_orders"], s["gross_profit"]) == (D("239.05"), 6, D("83.05"))


def test_second_review_repeats_the_order(spark):
    tables = dict(GOLDEN)
    tables["order_reviews"] = GOLDEN["order_reviews"] + [
        dict(review_id="r3", order_id="o1", review_creation_date=ts("2024-03-12 00:00:00"))
    ]
    wh = Warehouse(make_raw(spark, tables))
    assert wh.fct_orders.count() == 9
    assert metrics.executive_overview(wh.fct_orders).first()["net_revenue"] == D("348.10")
    before = [tuple(r) for r in metrics.category_performance(Warehouse(make_raw(spark, GOLDEN)).fct_order_items).collect()]
    assert [tuple(r) for r in metrics.category_performance(wh.fct_order_items).collect()] == before


def test_empty_tables(spark):
    wh = Warehouse(make_raw(spark, {}))
    assert all(v == 0 for v in checks(quality.data_quality_report(wh.raw)).values())
    assert tuple(metrics.executive_overview(wh.fct_orders).first()) == (0, 0, 0, None, None, None, None, None, None)
    assert wh.dim_date.count() == 0
    assert tuple(dashboard.customer_kpis(wh.fct_customer_value).first()) == (0, 0, None, None, None, None)


def test_age_band_bounds(spark):
    ages = [17, 18, 24, 25, 34, 35, 44, 45, 54, 55, None]
    want = ["under_18", "18_24", "18_24", "25_34", "25_34", "35_44", "35_44", "45_54", "45_54", "55_plus", "unknown"]
    raw = make_raw(spark, {
        "customers": [dict(customer_id=f"c{i}", customer_age=a) for i, a in enumerate(ages)],
        "sellers": [dict(seller_id=f"s{i}", seller_contact_age=a) for i, a in enumerate(ages)],
    })
    wh = Warehouse(raw)
    got_c = {r["customer_id"]: r["customer_age_group"] for r in wh.stg_customers.collect()}
    got_s = {r["seller_id"]: r["seller_age_group"] for r in wh.stg_sellers.collect()}
    assert [got_c[f"c{i}"] for i in range(len(ages))] == want
    assert [got_s[f"s{i}"] for i in range(len(ages))] == want


def test_order_gaps_same_day_and_first(spark):
    tables = dict(GOLDEN)
    tables["shop_orders"] = GOLDEN["shop_orders"] + [
        dict(order_id="o0", customer_id="c2", order_status="delivered", order_purchase_timestamp=ts("2024-02-29 08:00:00"))
    ]
    wh = Warehouse(make_raw(spark, tables))
    rows = {(r["customer_unique_id"], r["order_id"]): (r["order_sequence"], r["days_since_previous"])
            for r in analytics.customer_order_gaps(wh.fct_orders).collect()}
    assert rows[("u1", "o1")] == (1, None)
    assert rows[("u1", "o3")] == (2, 32)
    assert rows[("u1", "o0")] == (3, 28)
    assert rows[("u1", "o2")] == (4, 0)


def test_items_per_order(wh):
    rows = {r[0]: r[1:] for r in map(tuple, wh.order_items_agg.collect())}
    assert rows["o1"] == (2, 2, 1, D("110.05"), D("1.01"), D("109.05"), D("6.00"))
    assert rows["o4"] == (2, 1, 2, D("40.00"), D("10.00"), D("30.00"), D("0.00"))
    assert rows["o8"] == (1, 1, 1, D("30.00"), None, None, None)
    assert set(rows) == {"o1", "o2", "o4", "o5", "o7", "o8"}


def test_categories_by_month(wh):
    december, february = dt.date(2023, 12, 1), dt.date(2024, 2, 1)
    assert {tuple(r) for r in metrics.monthly_category_performance(wh.fct_order_items).collect()} == {
        (december, "toys", 3, 2, D("39.05"), D("27.05"), D("69.27"), D("13.02")),
        (december, "electronics", 1, 1, D("100.00"), D("30.00"), D("30.00"), D("100.00")),
        (february, "toys", 1, 1, D("50.00"), D("46.00"), D("92.00"), D("50.00")),
        (february, "electronics", 1, 1, D("50.00"), D("-20.00"), D("-40.00"), D("50.00")),
        (february, None, 1, 1, None, None, None, None),
    }


def test_category_shares_and_ranks(wh):
    assert {tuple(r) for r in dashboard.category_revenue_share(wh.fct_order_items).collect()} == {
        (None, 1, 1, None, None, None, None, None, 1, 1),
        ("electronics", 2, 2, D("150.00"), D("10.00"), D("6.67"), D("75.00"), D("62.75"), 2, 3),
        ("toys", 4, 3, D("89.05"), D("73.05"), D("82.03"), D("22.26"), D("37.25"), 3, 2),
    }


def test_seasons(wh):
    assert {tuple(r) for r in dashboard.revenue_seasonality(wh.fct_order_items).collect()} == {
        (12, "toys", D("39.05"), D("139.05"), D("28.08")),
        (12, "electronics", D("100.00"), D("139.05"), D("71.92")),
        (2, "toys", D("50.00"), D("100.00"), D("50.00")),
        (2, "electronics", D("50.00"), D("100.00"), D("50.00")),
        (2, None, None, D("100.00"), None),
    }


def test_customer_kpis(wh):
    # u1 placed three orders worth 159.05 together, u2 one worth 30.00.
    assert tuple(dashboard.customer_kpis(wh.fct_customer_value).first()) == (2, 1, D("50.00"), D("84.13"), D("94.53"), D("2.00"))


def test_retention_matrix_and_curve(wh):
    matrix = [tuple(r) for r in dashboard.retention_matrix(wh.fct_cohort_retention).collect()]
    assert matrix == [(dt.date(2023, 12, 1), 2, D("100.00"), None, D("50.00"), *[None] * 10)]
    # The latest orders came two months after the only cohort's first ones.
    curve = [tuple(r) for r in dashboard.retention_curve(wh.fct_cohort_retention).collect()]
    assert curve == [(1, 0, 2, D("0.00")), (2, 1, 2, D("50.00"))]


def test_date_range(wh, spark):
    days = quality.dq_date_range(wh.raw).first()
    assert tuple(days) == (ts("2023-12-05 12:00:00"), ts("2024-02-29 10:00:00"), None, None, None, None)
    assert tuple(quality.dq_date_range(make_raw(spark, {})).first()) == (None,) * 6
