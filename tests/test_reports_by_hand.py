"""Sales cube, shipping distance, revenue forecast, table profile and data expiry on hand-made shops.

All names, ids and texts are made up for the tests.
"""

import datetime as dt
import math
import random
import re
import tempfile
from collections import defaultdict

from emporium.operators import cube, forecast, profile, shipping
from emporium.plans.expiry import personal_data_expiry
from emporium.plans.warehouse import Warehouse
from emporium.sources.store import read_table
from golden import GOLDEN, dec, make_raw, ts


def test_cube_of_the_small_shop(spark):
    wh = Warehouse(make_raw(spark, GOLDEN))
    rows = [tuple(r) for r in cube.sales_cube(wh.fct_order_items, wh.raw.shop_orders, wh.raw.customers).collect()]
    cells = {r[:6]: r[6:] for r in rows}
    assert len(cells) == len(rows)
    # Seven items in five orders; the buyers of o7 and o8 are unknown, u1 bought twice.
    assert cells[0, 0, 0, None, None, None] == (7, 5, 2, dec("239.05"), dec("83.05"))
    assert cells[0, 0, 1, None, None, "CA"] == (2, 1, 1, dec("109.05"), dec("35.05"))
    assert cells[0, 0, 1, None, None, None] == (1, 1, 0, None, None)
    assert cells[1, 1, 0, dt.date(2023, 12, 1), "toys", None] == (3, 2, 2, dec("39.05"), dec("27.05"))
    for by in {r[:3] for r in rows}:
        assert sum(r[6] for r in rows if r[:3] == by) == 7
    empty = Warehouse(make_raw(spark, {}))
    assert cube.sales_cube(empty.fct_order_items, empty.raw.shop_orders, empty.raw.customers).count() == 0


def test_cube_keeps_one_row_per_order_and_person(spark):
    """No step groups by order or person together with the cells, which would take eight rows for each."""
    wh = Warehouse(make_raw(spark, GOLDEN))
    plan = cube.sales_cube(wh.fct_order_items, wh.raw.shop_orders, wh.raw.customers)._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("order_id" in keys for keys in grouped)
    assert not any(re.search("order_id|customer_unique_id", keys) and "by_month" in keys for keys in grouped)


def kilometres(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(lng1 - lng2)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def test_shipping_distance_equals_brute_force(spark):
    rng = random.Random(4)
    places = {f"{i:05}": (rng.randrange(-60, 60), rng.randrange(-179, 179)) for i in range(12)}
    prefix = lambda: rng.choice([*places, "lost", None])
    customers = {f"c{i}": (rng.choice(["CA", "NY", None]), prefix()) for i in range(40)}
    sellers = {f"s{i}": prefix() for i in range(8)}
    items = [(f"c{rng.randrange(42)}", rng.choice(["p1", "p2", "p3", None]), f"s{rng.randrange(9)}", rng.choice([None, "3.50", "8.00"])) for _ in range(300)]
    wh = Warehouse(make_raw(spark, {
        "geolocation": [dict(zip_code_prefix=z, geolocation_lat=dec(str(a)), geolocation_lng=dec(str(b))) for z, (a, b) in places.items()] + [dict(zip_code_prefix="lost")],
        "customers": [dict(customer_id=c, customer_state=s, customer_zip_code_prefix=z) for c, (s, z) in customers.items()],
        "sellers": [dict(seller_id=s, seller_zip_code_prefix=z) for s, z in sellers.items()],
        "shop_orders": [dict(order_id=f"c{i}", customer_id=f"c{i}", order_status="delivered") for i in range(42)],
        "order_items": [dict(order_id=c, product_id=p, seller_id=s, freight_value=dec(f)) for c, p, s, f in items],
    }))
    offers, states = defaultdict(set), defaultdict(list)
    for _, p, s, _ in items:
        if p and sellers.get(s) in places:
            offers[p].add(places[sellers[s]])
    for c, p, s, f in items:
        state, home = customers.get(c, (None, None))
        known = p and home in places and sellers.get(s) in places
        states[state].append(known and (f and float(f), kilometres(places[home], places[sellers[s]]), min(kilometres(places[home], o) for o in offers[p])))
    found = {r[0]: r[1:] for r in map(tuple, shipping.regional_shipping_distance(wh.fct_order_items, wh.raw.shop_orders, wh.raw.customers, wh.raw.sellers, wh.stg_geolocation).collect())}
    assert found.keys() == states.keys()
    for state, rows in states.items():
        located = [r for r in rows if r]
        freight = [r[0] for r in located if r[0]]
        assert found[state][:2] == (len(rows), len(located))
        expected = [sum(v) / len(v) for v in (freight, [r[1] for r in located], [r[2] for r in located])]
        assert all(abs(a - b) < 1e-3 for a, b in zip(found[state][2:], expected)) and found[state][4] <= found[state][3]


def monthly(spark, revenue):
    rows = [(c, dt.date(2020 + m // 12, m % 12 + 1, 1), dec(f"{v:.2f}")) for (c, m), v in revenue.items()]
    return spark.createDataFrame(rows, "product_category_name string, purchase_month date, net_revenue decimal(38,2)")


def test_forecast_finds_the_seasons_and_looks_at_nothing_later(spark):
    # Two categories, one without a name, sell twice as much in December.
    revenue = {(c, m): size * (2 if m % 12 == 11 else 1) for c, size in (("toys", 100), (None, 300)) for m in range(48)}
    rows = forecast.category_revenue_forecast(monthly(spark, revenue)).collect()
    assert len(rows) == 48 and {r["actual_revenue"] is None for r in rows if r["purchase_month"] > dt.date(2023, 12, 1)} == {True}
    for r in rows:
        m = r["purchase_month"].month - 1
        assert abs(r["forecast_revenue"] - revenue[r["product_category_name"], m]) < 1e-6
    changed = {k: v * (7 if k[1] >= 36 else 1) for k, v in revenue.items()} | {("new", 47): 5}
    later = {tuple(r)[:2]: r for r in forecast.category_revenue_forecast(monthly(spark, changed)).collect()}
    assert len(later) == 72 and later["new", dt.date(2023, 12, 1)]["forecast_revenue"] == 0
    assert later["new", dt.date(2023, 1, 1)]["actual_revenue"] == 0
    assert all(abs(later[tuple(r)[:2]]["forecast_revenue"] - r["forecast_revenue"]) < 1e-6 for r in rows if r["actual_revenue"] is not None)


def test_forecast_of_a_young_or_empty_shop(spark):
    assert forecast.category_revenue_forecast(monthly(spark, {})).count() == 0
    rows = forecast.category_revenue_forecast(monthly(spark, {("toys", 0): 10, ("toys", 1): 30, ("loss", 1): -4})).collect()
    assert len(rows) == 48
    expected = {("toys", True): 20.0, ("toys", False): 0.0, ("loss", True): 0.0, ("loss", False): 0.0}
    assert all(abs(r["forecast_revenue"] - expected[r["product_category_name"], r["actual_revenue"] is None]) < 1e-6 for r in rows)


def test_profile_by_hand(spark):
    shop = make_raw(spark, {
        "products": [dict(product_id=i, product_name=n, price=dec(p)) for i, n, p in (("a", "", "9.50"), ("a", " x", "10.00"), ("b", "X", "10.00"), ("c", None, "9.50"), ("d", "é", None))],
        "geolocation": [dict(zip_code_prefix="1", geolocation_lat=dec(v)) for v in ("0", "-0.00000001", "1234.5")],
        "shop_orders": [dict(order_id="o", order_approved_at=ts(t)) for t in ("2024-01-02", "2024-01-02 00:00:00.5", None)],
    })
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profile.raw_table_profile(shop).collect()}
    assert len(found) == sum(len(df.columns) for _, df in shop.items())
    assert found["products", "product_id"] == (5, 0, 4, "a", "d", "a", 2)
    assert found["products", "product_name"] == (5, 1, 4, "", "é", "", 1)
    assert found["products", "price"] == (5, 1, 2, "9.50", "10.00", "9.50", 2)
    assert found["products", "cost"] == (5, 5, 0, None, None, None, 0)
    assert found["geolocation", "geolocation_lat"] == (3, 0, 3, "-0.00000001", "1234.50000000", "-0.00000001", 1)
    assert found["shop_orders", "order_approved_at"] == (3, 1, 2, "2024-01-02 00:00:00.000000", "2024-01-02 00:00:00.500000", "2024-01-02 00:00:00.000000", 1)
    assert found["sellers", "seller_id"] == (0, 0, 0, None, None, None, 0)


def test_expiry_spares_orders_shared_with_active_persons_and_is_repeatable(spark):
    person = lambda c, u: dict(customer_id=c, customer_unique_id=u, customer_name="Ann Example", customer_age=40, customer_state="CA")
    shop = make_raw(spark, {
        # "shared" is a record of both persons; "old" has no person id, like the id of another person's record.
        "customers": [person("new", "u1"), person("shared", "u1"), person("shared", "u2"), person("past", "u2"), person("old", None), person("idle", "old")],
        "shop_orders": [dict(order_id=o, customer_id=c, order_purchase_timestamp=ts(t)) for o, c, t in (
            ("o1", "new", "2024-01-01 23:00:00"), ("o2", "shared", "2020-01-01"), ("o3", "past", "2020-12-31"), ("o4", "old", "2021-01-01"), ("o5", "nobody", "2019-01-01"))],
        "order_reviews": [dict(review_id=o, order_id=o, review_score=5, review_comment_title="t", review_comment_message="m") for o in ("o1", "o2", "o3", "o4", "o5", "o9")],
    })
    root = tempfile.mkdtemp(prefix="emporium-test-")
    cleared = personal_data_expiry(shop.shop_orders, shop.customers, shop.order_reviews, f"{root}/first")
    rows = sorted((r["customer_id"], r["customer_unique_id"] or "", r["customer_name"] is None, r["customer_state"]) for r in cleared.collect())
    assert rows == [("idle", "old", True, "CA"), ("new", "u1", False, "CA"), ("old", "", False, "CA"), ("past", "u2", True, "CA"), ("shared", "u1", False, "CA"), ("shared", "u2", True, "CA")]
    reviews = read_table(spark, f"{root}/first/order_reviews")
    # o3 belongs to an expired person only; nobody is known to have placed o5.
    assert {r["order_id"] for r in reviews.where("review_comment_title IS NULL AND review_comment_message IS NULL AND review_score = 5").collect()} == {"o3"}
    assert reviews.count() == 6
    again = personal_data_expiry(shop.shop_orders, cleared, reviews, f"{root}/second")
    assert sorted(map(str, again.collect())) == sorted(map(str, cleared.collect()))
    assert sorted(map(str, read_table(spark, f"{root}/second/order_reviews").collect())) == sorted(map(str, reviews.collect()))
