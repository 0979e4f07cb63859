"""Exact ranks and numberings agree with brute force, ties, NULLs and hot groups included."""

import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.ranking import in_ranges, number_within, quintile_scores


def brute_scores(values, descending=False):
    def below(v):
        if v is None:
            return 0
        return sum(1 for w in values if (w is not None and w > v if descending else w is None or w < v))

    return [1 + 5 * below(v) // len(values) for v in values]


def test_quintile_scores_match_brute_force(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        money = [D("5.00"), D("1.00"), None, D("5.00"), D("3.50"), D("-2.00"), None, D("9.99"), D("3.50"), D("0.00")] * 3
        days = [3, 1, 4, None, 5, 9, 2, 6, 5, 3] * 3
        rows = [(i, m, d) for i, (m, d) in enumerate(zip(money, days))]
        df = spark.createDataFrame(rows, "id int, money decimal(12,2), days int")
        out = quintile_scores(df, {"m": ("money", False), "d": ("days", True)})
        got = {r["id"]: (r["m"], r["d"]) for r in out.collect()}
        assert [got[i] for i in range(len(rows))] == list(zip(brute_scores(money), brute_scores(days, descending=True)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def numbering_rows():
    """One group with most of the rows, a few small ones, and awkward sort keys."""
    rng = random.Random(7)
    hexes = ["%032x" % rng.getrandbits(128) for _ in range(400)]
    rows = [("hot", "d1", h) for h in hexes]
    # Keys sharing a long prefix differ only after the sixth byte.
    rows += [("hot", "d1", "abcdefgh" + t) for t in ["", "a", "b", "ba", "zz"]]
    # Short, empty, non-ASCII and missing keys, and repeated keys (ties).
    rows += [("hot", "d1", k) for k in ["", "a", "\u00e9t\u00e9", "\u65e5\u672c", None, None, hexes[3], hexes[3]]]
    rows += [("cold", "d1", "%d" % i) for i in range(7)]
    rows += [("cold", "d2", None), ("other", "d1", "x")]
    return rows


def test_number_within_matches_row_number(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        df = spark.createDataFrame(numbering_rows(), "person string, day string, k string")
        got = number_within(df, ["person", "day"], "k", "n")
        w = Window.partitionBy("person", "day").orderBy("k")
        want = df.withColumn("n", F.row_number().over(w))
        # Ties may be numbered in either order; compare each group's multiset of (key, number).
        def shape(frame):
            return sorted(
                ((r["person"], r["day"], r["k"] is None, r["k"] or "", r["n"]) for r in frame.collect()),
            )
        assert got.columns == df.columns + ["n"]
        assert shape(got) == shape(want)
        assert got.count() == df.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_hot_group_with_a_shared_prefix_is_split(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        rows = [("hot", "order-%09d" % i) for i in range(500)] + [("cold%d" % i, "order-1") for i in range(20)]
        ranged = in_ranges(spark.createDataFrame(rows, "person string, k string"), ["person", "k"])
        sizes = [r["count"] for r in ranged.where("person = 'hot'").groupBy("_range").count().collect()]
        assert len(sizes) >= 4 and max(sizes) < 250
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_order_gaps_split_hot_person_day(spark):
    """A person-day holding most orders is numbered in ranges and still matches brute force."""
    import datetime as dt

    from emporium.operators import analytics
    from emporium.plans.warehouse import Warehouse
    from golden import make_raw

    # Made-up shop: person u0 places 120 orders on one day; ten others place a few.
    rng = random.Random(11)
    customers, orders = [], []
    def add(person, day, n):
        for _ in range(n):
            oid = "%032x" % rng.getrandbits(128)
            cid = "c" + oid[:8]
            customers.append(dict(customer_id=cid, customer_unique_id=person))
            orders.append(dict(order_id=oid, customer_id=cid, order_status="delivered",
                               order_purchase_timestamp=dt.datetime(2024, 1, day, rng.randrange(24))))
    add("u0", 5, 120)
    add("u0", 2, 3)
    add("u0", 9, 1)
    for p in range(1, 11):
        for day in rng.sample(range(1, 28), 3):
            add(f"u{p}", day, rng.randrange(1, 3))

    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        wh = Warehouse(make_raw(spark, {"customers": customers, "shop_orders": orders}))
        got = {(r["customer_unique_id"], r["order_id"]): (r["order_sequence"], r["days_since_previous"])
               for r in analytics.customer_order_gaps(wh.fct_orders).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")

    person_of = {c["customer_id"]: c["customer_unique_id"] for c in customers}
    by_person = {}
    for o in orders:
        by_person.setdefault(person_of[o["customer_id"]], []).append((o["order_purchase_timestamp"].date(), o["order_id"]))
    want = {}
    for person, rows in by_person.items():
        rows.sort()
        for i, (day, oid) in enumerate(rows):
            want[(person, oid)] = (i + 1, None if i == 0 else (day - rows[i - 1][0]).days)
    assert got == want
