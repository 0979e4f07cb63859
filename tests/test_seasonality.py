"""The seasonality model equals a direct least-squares fit of the same monthly rows."""

import datetime as dt
from decimal import Decimal

import numpy as np

from shop_tables import data_dir
from emporium.operators import metrics, seasonality
from emporium.plans.warehouse import Warehouse


def test_matches_numpy_least_squares(spark):
    monthly = metrics.monthly_sales(Warehouse.read(spark, data_dir("sf0.01")).fct_orders)
    rows = [r for r in monthly.collect() if r["purchase_month"] is not None and r["net_revenue"] is not None]
    first = min(r["purchase_month"] for r in rows)
    x, y = [], []
    for r in rows:
        m = r["purchase_month"]
        t = (m.year - first.year) * 12 + m.month - first.month
        x.append([1.0, float(t)] + [1.0 if m.month == k else 0.0 for k in range(2, 13)])
        y.append(float(r["net_revenue"]))
    beta, *_ = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)
    got = {r["term"]: r["coefficient"] for r in seasonality.revenue_seasonality_model(monthly).collect()}
    assert list(got) == seasonality.TERMS
    for term, b in zip(seasonality.TERMS, beta):
        assert abs(got[term] - b) <= 1e-6 * max(1.0, abs(b))


def test_underdetermined_gives_no_rows(spark):
    rows = [(dt.date(2024, m, 1), Decimal(100 + m)) for m in range(1, 13)]  # twelve months only
    df = spark.createDataFrame(rows, "purchase_month date, net_revenue decimal(38,2)")
    assert seasonality.revenue_seasonality_model(df).count() == 0
