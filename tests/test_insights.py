"""Hand-checked figures for the shipping, delivery-review, payment-plan, repeat and cross-sell analyses.

All ids and values are made up for the tests.
"""

from decimal import Decimal as D

from emporium.operators import analytics, insights
from emporium.plans.warehouse import Warehouse
from golden import make_raw, ts


def delivered_order(oid, cust, bought, est=None, done=None, carrier=None, status="delivered"):
    return dict(order_id=oid, customer_id=cust, order_status=status, order_purchase_timestamp=ts(bought),
                order_estimated_delivery_date=ts(est), order_delivered_customer_date=ts(done),
                order_delivered_carrier_date=ts(carrier))


def test_delay_bands_and_review_counts(spark):
    est = "2024-03-20 00:00:00"
    offsets = {"e8": -8, "e7": -7, "e1": -1, "z": 0, "l1": 1, "l3": 3, "l4": 4, "l7": 7, "l8": 8}
    orders = [
        delivered_order(oid, "c1", "2024-03-01 10:00:00", est, f"2024-03-{20 + d:02d} 23:30:00")
        for oid, d in offsets.items()
    ]
    # The same order twice: the later delivery (two days late) is used.
    orders += [delivered_order("dup", "c1", "2024-03-01 10:00:00", est, "2024-03-21 08:00:00"),
               delivered_order("dup", "c1", "2024-03-01 10:00:00", est, "2024-03-22 08:00:00")]
    # Left out: no delivery date, and not delivered.
    orders += [delivered_order("nodate", "c1", "2024-03-01 10:00:00", est, None),
               delivered_order("gone", "c1", "2024-03-01 10:00:00", est, "2024-03-20 00:00:00", status="canceled")]
    reviews = [
        dict(review_id="r1", order_id="l1", review_score=5),
        dict(review_id="r1", order_id="l1", review_score=5),  # an exact repeat counts once
        dict(review_id="r2", order_id="l1", review_score=2),
        dict(review_id="r3", order_id="l3", review_score=None),  # no score: ignored
        dict(review_id="r4", order_id="dup", review_score=1),
        dict(review_id="r5", order_id="z", review_score=4),
        dict(review_id="r6", order_id="gone", review_score=1),
    ]
    raw = make_raw(spark, {"shop_orders": orders, "order_reviews": reviews})
    got = {r["delay_band"]: tuple(r)[1:] for r in insights.review_score_by_delivery_delay(raw.shop_orders, raw.order_reviews).collect()}
    assert got == {
        "early_8_plus": (1, 0, 0, None, None),
        "early_1_7": (2, 0, 0, None, None),
        "on_estimate": (1, 1, 1, D("4.00"), D("0.00")),
        "late_1_3": (3, 2, 3, D("2.67"), D("66.67")),
        "late_4_7": (2, 0, 0, None, None),
        "late_8_plus": (1, 0, 0, None, None),
    }


def test_seller_shipping_timeliness(spark):
    orders = [
        delivered_order("o1", "c1", "2024-01-01 00:00:00", carrier="2024-01-03 12:00:00"),
        delivered_order("o2", "c1", "2024-01-01 00:00:00", carrier="2024-01-02 00:00:00"),
        delivered_order("o3", "c1", "2024-01-01 00:00:00", carrier=None),
        # The same order twice: the earlier handover counts.
        delivered_order("o4", "c1", "2024-01-01 00:00:00", carrier="2024-01-05 00:00:00"),
        delivered_order("o4", "c1", "2024-01-01 00:00:00", carrier="2024-01-04 00:00:00"),
        delivered_order("o5", "c1", "2024-01-01 00:00:00", carrier="2024-01-09 00:00:00", status="canceled"),
    ]
    limit = ts("2024-01-02 00:00:00")
    items = [
        dict(order_id="o1", order_item_id=1, seller_id="s1", shipping_limit_date=limit),  # 1.5 days late
        dict(order_id="o2", order_item_id=1, seller_id="s1", shipping_limit_date=limit),  # exactly on the limit
        dict(order_id="o3", order_item_id=1, seller_id="s1", shipping_limit_date=limit),  # handover unknown
        dict(order_id="o2", order_item_id=2, seller_id="s1", shipping_limit_date=None),  # limit unknown
        dict(order_id="o4", order_item_id=1, seller_id="s2", shipping_limit_date=limit),  # 2 days late
        dict(order_id="o5", order_item_id=1, seller_id="s2", shipping_limit_date=limit),  # not delivered
    ]
    sellers = [dict(seller_id="s1", seller_state="CA"), dict(seller_id="s2", seller_state="NY")]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "order_items": items, "sellers": sellers}))
    got = {r["seller_id"]: tuple(r)[1:] for r in insights.seller_shipping_timeliness(wh.fct_order_items, wh.raw.shop_orders, wh.stg_sellers).collect()}
    # o4 appears twice in the orders, so its item appears twice in the item fact.
    assert got == {
        "s1": ("CA", 4, 2, 1, D("50.00"), D("1.50")),
        "s2": ("NY", 2, 2, 2, D("100.00"), D("2.00")),
    }


def test_installment_plan_mix(spark):
    orders = [delivered_order(f"o{i}", "c1", "2024-01-01 00:00:00") for i in range(1, 5)]
    orders.append(delivered_order("o5", "c1", "2024-01-01 00:00:00", status="canceled"))
    items = [dict(order_id=f"o{i}", order_item_id=1, price=D("10.00"), discount_rate=D("0")) for i in range(1, 6)]
    payments = [
        dict(order_id="o1", payment_sequential=1, payment_installments=1, payment_value=D("4.00")),
        dict(order_id="o1", payment_sequential=2, payment_installments=3, payment_value=D("6.00")),
        dict(order_id="o2", payment_sequential=1, payment_installments=3, payment_value=D("10.00")),
        dict(order_id="o3", payment_sequential=1, payment_installments=1, payment_value=D("10.00")),
        dict(order_id="o5", payment_sequential=1, payment_installments=1, payment_value=D("10.00")),
    ]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "order_items": items, "order_payments": payments}))
    got = {r["max_payment_installments"]: tuple(r)[1:] for r in insights.installment_plan_mix(wh.fct_orders).collect()}
    assert got == {
        3: (2, D("50.00"), D("20.00"), D("20.00"), D("10.00")),
        1: (1, D("25.00"), D("10.00"), D("10.00"), D("10.00")),
        None: (1, D("25.00"), D("10.00"), None, D("10.00")),
    }


def test_repeat_purchase_interval_by_cohort(spark):
    customers = [dict(customer_id=f"c{i}", customer_unique_id=f"u{i}") for i in range(1, 5)]
    orders = [
        delivered_order("a1", "c1", "2024-01-05 10:00:00"),
        delivered_order("a2", "c1", "2024-01-15 10:00:00"),
        delivered_order("a3", "c1", "2024-03-01 10:00:00"),  # a third order does not change the interval
        delivered_order("b1", "c2", "2024-01-20 10:00:00"),
        delivered_order("b2", "c2", "2024-01-20 18:00:00"),  # same day: 0 days
        delivered_order("b3", "c2", "2024-01-19 10:00:00", status="canceled"),
        delivered_order("d1", "c3", "2024-01-31 23:00:00"),  # one order only
        delivered_order("e1", "c4", "2024-02-01 00:00:00"),
        delivered_order("e2", "c4", "2024-02-04 00:00:00"),
    ]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "customers": customers}))
    got = {str(r["cohort_month"]): tuple(r)[1:] for r in insights.repeat_purchase_interval_by_cohort(wh.fct_orders).collect()}
    assert got == {
        "2024-01-01": (3, 2, D("66.67"), D("5.00"), D("5.00")),
        "2024-02-01": (1, 1, D("100.00"), D("3.00"), D("3.00")),
    }


def test_cross_sell_lift(spark):
    products = [dict(product_id=f"p{c}", product_category_name=c) for c in ("a", "b", "c")]
    products.append(dict(product_id="pn", product_category_name=None))
    baskets = {"o1": ["a", "b"], "o2": ["a", "b", "b"], "o3": ["a", "c"], "o4": ["c"], "o5": ["n"], "o6": ["a", "b", "c"]}
    orders = [delivered_order(o, "c1", "2024-01-01 00:00:00") for o in baskets]
    orders.append(delivered_order("o7", "c1", "2024-01-01 00:00:00", status="canceled"))
    baskets["o7"] = ["a", "c"]
    items = [dict(order_id=o, order_item_id=i + 1, product_id=f"p{c}") for o, cats in baskets.items() for i, c in enumerate(cats)]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "order_items": items, "products": products}))
    got = {(r["category_a"], r["category_b"]): tuple(r)[2:] for r in insights.category_cross_sell_lift(wh.fct_order_items).collect()}
    # Five orders hold a category (o5 holds only a NULL one): a in 4, b in 3, c in 3.
    assert got == {
        ("a", "b"): (3, 4, 3, 5, D("2.40"), D("1.25")),
        ("a", "c"): (2, 4, 3, 5, D("2.40"), D("0.83")),
        ("b", "c"): (1, 3, 3, 5, D("1.80"), D("0.56")),
    }


def test_customer_state_delivery_gap(spark):
    customers = [dict(customer_id="c1", customer_state="CA"), dict(customer_id="c2", customer_state="NY")]
    est = "2024-03-20 00:00:00"
    orders = [
        delivered_order("o1", "c1", "2024-03-01 10:00:00", est, "2024-03-23 09:00:00"),  # 3 days late
        delivered_order("o2", "c1", "2024-03-01 10:00:00", est, "2024-03-14 09:00:00"),  # 6 days early
        delivered_order("o3", "c1", "2024-03-01 10:00:00", est, None),  # no delivery date
        delivered_order("o4", "c2", "2024-03-01 10:00:00", est, "2024-03-19 23:59:59"),  # 1 day early
        delivered_order("o5", "c2", "2024-03-01 10:00:00", est, "2024-03-25 00:00:00", status="canceled"),
        delivered_order("o6", "c9", "2024-03-01 10:00:00", est, "2024-03-20 12:00:00"),  # no customer record
    ]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "customers": customers}))
    got = {r["customer_state"]: tuple(r)[1:] for r in insights.customer_state_delivery_gap(wh.fct_orders, wh.raw.shop_orders).collect()}
    assert got == {
        "CA": (2, 1, D("50.00"), D("-1.50"), 3),
        "NY": (1, 0, D("0.00"), D("-1.00"), 0),
        None: (1, 0, D("0.00"), D("0.00"), 0),
    }


def test_seller_dispatch_lead_time(spark):
    def order(oid, approved, carrier, status="delivered"):
        return dict(order_id=oid, customer_id="c1", order_status=status, order_purchase_timestamp=ts("2024-01-01 00:00:00"),
                    order_approved_at=ts(approved), order_delivered_carrier_date=ts(carrier))
    orders = [
        order("o1", "2024-01-01 00:00:00", "2024-01-01 10:30:00"),  # 10.5 hours
        order("o2", "2024-01-01 00:00:00", "2024-01-02 01:59:00"),  # 25.98 hours
        order("o3", "2024-01-02 00:00:00", "2024-01-01 00:00:00"),  # handed over before approval
        order("o4", None, "2024-01-01 00:00:00"),  # approval unknown
        order("o5", "2024-01-01 00:00:00", "2024-01-01 01:00:00", status="canceled"),
    ]
    items = [
        dict(order_id="o1", order_item_id=1, seller_id="s1"),
        dict(order_id="o1", order_item_id=2, seller_id="s1"),  # the same order counts once per seller
        dict(order_id="o2", order_item_id=1, seller_id="s1"),
        dict(order_id="o3", order_item_id=1, seller_id="s1"),
        dict(order_id="o4", order_item_id=1, seller_id="s1"),
        dict(order_id="o5", order_item_id=1, seller_id="s1"),
        dict(order_id="o2", order_item_id=2, seller_id="s2"),
    ]
    sellers = [dict(seller_id="s1", seller_state="CA"), dict(seller_id="s2", seller_state="TX")]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "order_items": items, "sellers": sellers}))
    got = {r["seller_id"]: tuple(r)[1:] for r in insights.seller_dispatch_lead_time(wh.fct_order_items, wh.raw.shop_orders, wh.stg_sellers).collect()}
    # Mean of 10.5 and 25.9833 hours is 18.24; the median of the whole hours 10 and 25 is 17.5.
    assert got == {
        "s1": ("CA", 4, 2, 1, D("18.24"), D("17.50")),
        "s2": ("TX", 1, 1, 0, D("25.98"), D("25.00")),
    }


def test_category_delivery_gap_by_month(spark):
    products = [dict(product_id="pa", product_category_name="a"), dict(product_id="pb", product_category_name="b")]
    est = "2024-03-20 00:00:00"
    orders = [
        delivered_order("o1", "c1", "2024-03-01 10:00:00", est, "2024-03-22 10:00:00"),  # 2 days late
        delivered_order("o2", "c1", "2024-03-02 10:00:00", est, "2024-03-15 10:00:00"),  # 5 days early
        delivered_order("o3", "c1", "2024-04-02 10:00:00", est, "2024-03-20 10:00:00"),  # on the estimate
        delivered_order("o4", "c1", "2024-03-03 10:00:00", est, None),  # no delivery date
    ]
    items = [
        dict(order_id="o1", order_item_id=1, product_id="pa"),
        dict(order_id="o1", order_item_id=2, product_id="pa"),  # one order, counted once per category
        dict(order_id="o1", order_item_id=3, product_id="pb"),
        dict(order_id="o2", order_item_id=1, product_id="pa"),
        dict(order_id="o3", order_item_id=1, product_id="px"),  # no catalog entry: NULL category
        dict(order_id="o4", order_item_id=1, product_id="pa"),
    ]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "order_items": items, "products": products}))
    got = {(str(r["purchase_month"]), r["product_category_name"]): tuple(r)[2:]
           for r in insights.category_delivery_gap_by_month(wh.fct_order_items, wh.raw.shop_orders).collect()}
    assert got == {
        ("2024-03-01", "a"): (2, 1, D("50.00"), D("-1.50")),
        ("2024-03-01", "b"): (1, 1, D("100.00"), D("2.00")),
        ("2024-04-01", None): (1, 0, D("0.00"), D("0.00")),
    }


def test_customer_second_order_category(spark):
    products = [dict(product_id=f"p{c}", product_category_name=c) for c in ("a", "b", "c")]
    customers = [dict(customer_id=f"c{i}", customer_unique_id=f"u{i}") for i in range(1, 5)]
    orders = [
        delivered_order("x1", "c1", "2024-01-01 10:00:00"), delivered_order("x2", "c1", "2024-02-01 10:00:00"),
        delivered_order("x3", "c1", "2024-03-01 10:00:00"),
        delivered_order("y1", "c2", "2024-01-05 10:00:00"), delivered_order("y2", "c2", "2024-01-06 10:00:00"),
        delivered_order("z1", "c3", "2024-01-07 10:00:00"),
        delivered_order("w1", "c4", "2024-01-08 10:00:00"), delivered_order("w2", "c4", "2024-01-09 10:00:00", status="canceled"),
    ]
    baskets = {"x1": ["a", "b"], "x2": ["b"], "x3": ["a"], "y1": ["a"], "y2": ["c", "c"], "z1": ["a"], "w1": ["a"], "w2": ["a"]}
    items = [dict(order_id=o, order_item_id=i + 1, product_id=f"p{c}") for o, cs in baskets.items() for i, c in enumerate(cs)]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "order_items": items, "products": products, "customers": customers}))
    got = {r["product_category_name"]: tuple(r)[1:]
           for r in insights.customer_second_order_category(wh.fct_orders, wh.fct_order_items).collect()}
    # u1: first {a, b}, second {b} (the third order does not count); u2: first {a}, second {c};
    # u3 and u4 have no second delivered order.
    assert got == {"a": (2, 0, D("0.00")), "b": (1, 1, D("100.00"))}


def test_seller_review_scores(spark):
    orders = [delivered_order(f"o{i}", "c1", "2024-01-01 00:00:00") for i in range(1, 4)]
    orders.append(delivered_order("o4", "c1", "2024-01-01 00:00:00", status="canceled"))
    items = [
        dict(order_id="o1", order_item_id=1, seller_id="s1"), dict(order_id="o1", order_item_id=2, seller_id="s1"),
        dict(order_id="o1", order_item_id=3, seller_id="s2"),  # o1's reviews count for both sellers
        dict(order_id="o2", order_item_id=1, seller_id="s1"),
        dict(order_id="o3", order_item_id=1, seller_id="s1"),
        dict(order_id="o4", order_item_id=1, seller_id="s2"),
    ]
    reviews = [
        dict(review_id="r1", order_id="o1", review_score=5),
        dict(review_id="r1", order_id="o1", review_score=5),  # an exact repeat counts once
        dict(review_id="r2", order_id="o1", review_score=1),
        dict(review_id="r3", order_id="o2", review_score=None),  # no score: left out
        dict(review_id="r4", order_id="o4", review_score=1),  # canceled order
    ]
    sellers = [dict(seller_id="s1", seller_state="CA"), dict(seller_id="s2", seller_state="NY")]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "order_items": items, "order_reviews": reviews, "sellers": sellers}))
    got = {r["seller_id"]: tuple(r)[1:] for r in insights.seller_review_scores(wh.fct_order_items, wh.raw.order_reviews, wh.stg_sellers).collect()}
    assert got == {
        "s1": ("CA", 3, 1, D("33.33"), 2, D("3.00"), D("50.00")),
        "s2": ("NY", 1, 1, D("100.00"), 2, D("3.00"), D("50.00")),
    }


def test_product_return_buyers(spark):
    customers = [dict(customer_id=f"c{i}", customer_unique_id=u) for i, u in [(1, "u1"), (2, "u1"), (3, "u2"), (4, None)]]
    orders = [
        delivered_order("o1", "c1", "2024-01-01 00:00:00"), delivered_order("o2", "c2", "2024-02-01 00:00:00"),
        delivered_order("o3", "c3", "2024-01-01 00:00:00"), delivered_order("o4", "c3", "2024-03-01 00:00:00", status="canceled"),
        delivered_order("o5", "c4", "2024-01-01 00:00:00"),
    ]
    items = [
        dict(order_id="o1", order_item_id=1, product_id="p1"), dict(order_id="o1", order_item_id=2, product_id="p1"),
        dict(order_id="o2", order_item_id=1, product_id="p1"),  # u1 buys p1 in two orders
        dict(order_id="o2", order_item_id=2, product_id="p2"),
        dict(order_id="o3", order_item_id=1, product_id="p1"),
        dict(order_id="o4", order_item_id=1, product_id="p1"),  # canceled: not a second purchase
        dict(order_id="o5", order_item_id=1, product_id="p2"),  # no person
    ]
    wh = Warehouse(make_raw(spark, {"shop_orders": orders, "order_items": items, "customers": customers}))
    got = {r["product_id"]: tuple(r)[1:] for r in insights.product_return_buyers(wh.fct_order_items, wh.fct_orders).collect()}
    assert got == {"p1": (2, 1, D("50.00")), "p2": (1, 0, D("0.00"))}


def test_category_price_bands(spark):
    prices = ["25.00", "25.01", "1000.00", "1000.01", "0.00", None, "20.00"]
    raw = make_raw(spark, {
        "shop_orders": [delivered_order("o1", "c1", "2024-03-01 10:00:00")],
        "products": [dict(product_id="p1", product_category_name="toys", cost=D("10.00"))],
        "order_items": [dict(order_id="o1", order_item_id=i, product_id="p1", price=p and D(p), discount_rate=D("0.10"))
                        for i, p in enumerate(prices)] + [dict(order_id="o1", order_item_id=9, product_id="gone", price=D("5.00"))],
    })
    rows = analytics.category_price_bands(Warehouse(raw).fct_order_items).collect()
    got = {(r["product_category_name"], r["price_band"]): r for r in rows}
    assert {k: r["items_sold"] for k, r in got.items()} == {
        ("toys", "up_to_25"): 2, ("toys", "up_to_50"): 1, ("toys", "up_to_1000"): 1, ("toys", "over_1000"): 1,
        ("toys", "invalid"): 1, ("toys", "unknown"): 1, (None, "up_to_25"): 1}
    # 25.00 + 20.00 less a tenth is 40.50; less two costs of 10.00 is 20.50, or 50.62 % of it.
    cheap = got["toys", "up_to_25"]
    assert tuple(cheap)[3:] == (D("45.00"), D("4.50"), D("40.50"), D("20.50"), D("10.00"), D("50.62"))
    assert got["toys", "invalid"]["discount_pct"] is None and got["toys", "unknown"]["gross_item_revenue"] is None
