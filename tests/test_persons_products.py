"""Customer history, repurchase model, recommendations, backlog, comment words and reconciliation on hand-made shops.

All names, ids and texts are made up for the tests.
"""

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.operators import insights, metrics, persons, recommendations
from emporium.operators.components import connected_components
from emporium.plans.warehouse import Warehouse
from golden import GOLDEN, dec, make_raw, ts


def order(order_id, customer_id, bought, **more):
    return dict(order_id=order_id, customer_id=customer_id, order_status="delivered", order_purchase_timestamp=ts(bought), **more)


def test_history_starts_a_new_row_when_old_values_return(spark):
    customers = [dict(customer_id=c, customer_unique_id="u", customer_state=s, customer_segment=None) for c, s in (("a", "CA"), ("b", "NY"), ("n", None))]
    days = ["a", "a", "b", "a", "n", "n"]
    shop = make_raw(spark, {"customers": customers, "shop_orders": [order(str(i), c, f"2024-01-0{i + 1}") for i, c in enumerate(days)] + [order("x", "b", "2024-01-04")]})
    rows = persons.dim_customer_history(shop.shop_orders, shop.customers).orderBy("valid_from").collect()
    # On the fourth day NY counts, as the larger of two states.
    assert [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["customer_state"]) for r in rows] == [(1, 3, "CA"), (3, 5, "NY"), (5, None, None)]


def test_history_of_one_person_with_nearly_all_orders(spark):
    """The person's rows fill several ranges, and every change is still found once."""
    states = [random.Random(i // 3).choice("AB") for i in range(3000)]
    orders = spark.range(3000).select(F.col("id").cast("string").alias("customer_id"), F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz").alias("order_purchase_timestamp"))
    customers = spark.createDataFrame([(str(i), "u" if i % 100 else f"u{i}", None, s, None) for i, s in enumerate(states)],
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_state string, customer_segment string")
    rows = persons.dim_customer_history(orders, customers).where("customer_unique_id = 'u'").orderBy("valid_from").collect()
    runs = [k for k, _ in itertools.groupby(s for i, s in enumerate(states) if i % 100)]
    assert [r["customer_state"] for r in rows] == runs
    assert [r["valid_to"] for r in rows] == [r["valid_from"] for r in rows[1:]] + [None]


def test_trailing_year_by_hand(spark):
    """One person returns after a gap of 13 months, one orders again just in time, and one stays away."""
    months = {"back": ["2020-01", "2021-02"], "steady": ["2020-01", "2021-01"], "gone": ["2020-01"], None: ["2019-01"]}
    shop = make_raw(spark, {
        "customers": [dict(customer_id=str(u), customer_unique_id=u) for u in months],
        "shop_orders": [order(f"{u}{m}", str(u), f"{m}-15") for u, all_ in months.items() for m in all_] * 2,
    })
    rows = [tuple(r) for r in persons.trailing_year_customers(Warehouse(shop).customer_orders).orderBy("purchase_month").collect()]
    assert [r[0] for r in rows] == [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(14)]
    assert rows[0][1:] == (3, 3, 0, 0, None) and {r[1:] for r in rows[1:12]} == {(3, 0, 0, 0, Decimal("0.00"))}
    assert [r[1:] for r in rows[12:]] == [(1, 0, 0, 2, Decimal("66.67")), (2, 0, 1, 0, Decimal("0.00"))]
    assert persons.trailing_year_customers(Warehouse(make_raw(spark, {})).customer_orders).count() == 0


def test_identity_links_follow_long_chains(spark):
    """Records of one person, each sharing only its id or its home with the next one."""
    chain = [dict(customer_id=f"r{(i * 37) % 101:03}", customer_unique_id=f"u{i // 2}", customer_name=f"n{(i + 1) // 2}", customer_zip_code_prefix="00501") for i in range(101)]
    alone = [dict(customer_id="x", customer_name=" ", customer_zip_code_prefix="00501"), dict(customer_id="y", customer_name=" ", customer_zip_code_prefix="00501"),
             dict(customer_id="z", customer_unique_id="r000"), dict(customer_id="z", customer_unique_id="other")]
    found = {r[0]: r[1:] for r in map(tuple, persons.customer_identity_links(make_raw(spark, {"customers": (chain + alone) * 2}).customers).collect())}
    assert {found[r["customer_id"]] for r in chain} == {("r000", 101, 51)}
    assert (found["x"], found["y"], found["z"], len(found)) == (("x", 1, 0), ("y", 1, 0), ("z", 1, 2), 104)


def test_identity_links_join_only_what_is_shared(spark, monkeypatch):
    """Two of fifty records share a home; the ids and homes of the others take no part in the search for components."""
    links = []
    monkeypatch.setattr(persons, "connected_components", lambda edges, *ends: links.append(edges.count()) or connected_components(edges, *ends))
    rows = [dict(customer_id=f"r{i:02}", customer_unique_id=f"u{i}", customer_name=f"n{max(i, 1)}", customer_zip_code_prefix="00501") for i in range(50)]
    found = {r[0]: r[1:] for r in map(tuple, persons.customer_identity_links(make_raw(spark, {"customers": rows}).customers).collect())}
    assert links == [1]
    assert found["r00"] == found["r01"] == ("r00", 2, 2) and found["r02"] == ("r02", 1, 1) and len(found) == 50


def test_repurchase_probability_uses_nothing_later(spark):
    rng = random.Random(2)
    customers = [dict(customer_id=f"c{i}", customer_unique_id=f"u{i}") for i in range(400)]
    day = dt.datetime(2020, 1, 1)
    orders = [order(f"o{i}-{n}", f"c{i}", str(day + dt.timedelta(days=rng.randrange(1460)))) for i in range(400) for n in range(1 + i % 5)]
    last = order("last", "c0", "2024-01-01")
    cutoff = ts("2024-01-01") - dt.timedelta(days=365)
    earlier = [o for o in orders if o["order_purchase_timestamp"] <= cutoff]
    found = []
    for some in (orders, earlier):
        shop = make_raw(spark, {"customers": customers, "shop_orders": some + [last]})
        found.append({r["customer_unique_id"]: r for r in persons.repurchase_probability(shop.shop_orders, shop.customers).collect()})
    full, cut = found
    assert full.keys() == cut.keys() and len({round(r["probability"], 6) for r in full.values()}) > 50
    assert all(abs(full[u]["probability"] - cut[u]["probability"]) < 1e-6 for u in full)
    assert {u for u, r in cut.items() if r["reordered"]} <= {"u0"} and sum(r["reordered"] for r in full.values()) > 50
    none = make_raw(spark, {})
    assert persons.repurchase_probability(none.shop_orders, none.customers).count() == 0


def test_recommendations_equal_brute_force_with_one_very_busy_buyer(spark):
    rng = random.Random(3)
    baskets = {"busy": {f"p{i:02}" for i in range(40)}} | {f"u{i}": {f"p{rng.randrange(50):02}" for _ in range(rng.randint(1, 6))} for i in range(60)}
    shop = make_raw(spark, {
        "customers": [dict(customer_id=u, customer_unique_id=u) for u in baskets],
        "shop_orders": [order(u, u, "2024-01-01") for u in baskets] * 2,
        "order_items": [dict(order_id=u, product_id=p) for u, products in baskets.items() for p in products],
    })
    buyers = defaultdict(set)
    for u, products in baskets.items():
        for p in products:
            buyers[p].add(u)
    expected = []
    for p in buyers:
        both = [(-len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q]), -len(buyers[p] & buyers[q]), q) for q in buyers if q != p]
        best = sorted(b for b in both if b[1] <= -2)[:10]
        expected += [(p, rank, q, -n, -s) for rank, (s, n, q) in enumerate(best, 1)]
    found = recommendations.product_recommendations(shop.shop_orders, shop.order_items, shop.customers, block=4)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_backlog_by_hand(spark):
    late = dict(order_delivered_customer_date=ts("2024-01-04 01:00:00"), order_estimated_delivery_date=ts("2024-01-02"))
    shop = make_raw(spark, {"shop_orders": [
        order("a", "c", "2024-01-01 23:00:00", **late), order("a", "c", "2024-01-01 22:00:00", **late),
        order("b", "c", "2024-01-02", order_delivered_customer_date=ts("2024-01-02 09:00:00")),
        order("c", "c", "2024-01-03", order_delivered_customer_date=ts("2024-01-09")),
        order("d", "c", "2024-01-05", order_delivered_customer_date=ts("2024-01-04")),
    ]})
    rows = insights.daily_order_backlog(shop.shop_orders, Warehouse(shop).dim_date).orderBy("date_day").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 0, 1, 0), (1, 1, 1, 0), (1, 0, 2, 1), (0, 1, 1, 0), (0, 0, 1, 0)]


def test_comment_words_of_many_scripts(spark):
    texts = [(1, "Don't! DON'T"), (5, "Été été été"), (2, "日本語。नमस्ते 3x"), (4, "don"), (4, None), (None, "don")]
    shop = make_raw(spark, {"order_reviews": [dict(review_id=str(i), review_score=s, review_comment_message=m) for i, (s, m) in enumerate(texts)] * 2})
    found = {r["word"]: tuple(r)[1:] for r in insights.review_comment_terms(shop.order_reviews).collect()}
    assert set(found) == {"don", "t", "été", "été", "日本語", "नमस्ते", "3x"}
    assert found["don"] == (2, 1, Decimal("50.00"), Decimal("2.50"))


def test_a_second_review_inflates_the_order_fact_only(spark):
    def months(tables):
        wh = Warehouse(make_raw(spark, tables))
        found = insights.revenue_reconciliation(metrics.monthly_sales(wh.fct_orders), wh.fct_order_items, wh.stg_orders, wh.stg_order_items)
        return {r["purchase_month"]: tuple(r)[1:] for r in found.collect()}

    december = dt.date(2023, 12, 1)
    assert months(GOLDEN)[december] == (dec("139.05"), dec("139.05"), dec("139.05"), dec("0.00"), dec("0.00"))
    twice = GOLDEN | {"order_reviews": [*GOLDEN["order_reviews"], dict(review_id="r3", order_id="o4")]}
    assert months(twice)[december] == (dec("169.05"), dec("139.05"), dec("139.05"), dec("30.00"), dec("0.00"))
