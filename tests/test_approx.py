"""Approximate answers stay within their stated error against the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from shop_tables import data_dir
from emporium.operators import approx
from emporium.operators.marts import delivered
from emporium.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.read(spark, data_dir("sf0.01"))


def test_distinct_customers_within_five_percent(wh):
    est = {r[0]: r[1] for r in approx.approx_distinct_customers_by_month(wh.fct_orders).collect()}
    exact = {
        r[0]: r[1]
        for r in delivered(wh.fct_orders)
        .where("customer_unique_id IS NOT NULL AND purchase_month IS NOT NULL")
        .groupBy("purchase_month").agg(F.count_distinct("customer_unique_id")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_percentiles_within_rank_window(wh):
    rows = delivered(wh.fct_orders).where("purchase_month IS NOT NULL AND net_item_revenue IS NOT NULL")
    values = {}
    for r in rows.select("purchase_month", "net_item_revenue").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_order_value_percentiles(wh.fct_orders).collect():
        vals = sorted(values[r["purchase_month"]])
        n = len(vals)
        assert r["orders"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            window = max(1, int(0.01 * n))
            lo, hi = max(1, target - window), min(n, target + window)
            assert r[name] in vals[lo - 1:hi]


def test_heavy_products(wh):
    rows = delivered(wh.fct_order_items).where("product_id IS NOT NULL")
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("product_id").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_top_products(wh.fct_order_items).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.006 * n)
    assert all(exact[p] >= 0.004 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)
