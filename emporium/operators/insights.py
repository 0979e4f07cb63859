"""Follow-up questions on shipping, reviews, payment plans, repeat buying and cross-selling.

Each analysis answers one question an operations or marketing team asks of
the facts:

- which sellers hand items to the carrier after the promised shipping limit;
- how review scores fall as deliveries arrive later than estimated;
- how orders and revenue split by the length of the payment plan;
- how long new buyers of each month take to buy a second time;
- which category pairs sell together more often than chance;
- which customer states, and which categories month by month, receive
  orders late against the estimate;
- how long each seller takes from payment approval to carrier handover, and
  how its orders are reviewed;
- whether repeat buyers come back for a category they bought first, and
  which products people buy again;
- how many orders were under way at the end of each day, and how many overdue;
- which words come with low review scores;
- where repeated rows inflate the revenue of the facts.

Every result is an aggregation over keyed joins; nothing is collected per
person or per order beyond what the calendar or the catalog bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    count_if,
    elapsed_micros,
    exact_mean,
    mean_elapsed,
    money_sum,
    month_start,
    pct,
    ratio,
    whole_days,
)
from emporium.operators.analytics import category_pairs, category_sets, first_two_orders, seller_states
from emporium.operators.marts import DELIVERED, delivered
from emporium.operators.ranking import attach_scalars

# Delivery delay bands: label and inclusive bounds of (delivery date minus
# estimated date) in days; None leaves a side open.
DELAY_BANDS = [
    ("early_8_plus", None, -8),
    ("early_1_7", -7, -1),
    ("on_estimate", 0, 0),
    ("late_1_3", 1, 3),
    ("late_4_7", 4, 7),
    ("late_8_plus", 8, None),
]

LOW_SCORE = 2  # review scores at or below this are low

def _cents_quotient(num: Column, den: Column) -> Column:
    """``round(num / den, 2)`` for non-negative whole numbers, exact at any size.

    Pass decimal(38,0) operands so that products of counts cannot overflow.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    cents = F.when(d > 0, (n * F.lit(200) + d) / (d * F.lit(2)))
    whole = F.floor(cents)
    # The quotient above carries six places; correct it against the exact product.
    fixed = F.when(whole * d * 2 > n * 200 + d, whole - 1).otherwise(whole)
    return (fixed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(20,2)")


# --- shipping -----------------------------------------------------------------


def order_handover(raw_orders: DataFrame) -> DataFrame:
    """Earliest recorded carrier handover per order id; repeated order rows collapse."""
    return (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_delivered_carrier_date").alias("handed_over_at"))
    )


def seller_shipping_timeliness(fct_order_items_df: DataFrame, raw_orders: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Share of each seller's delivered items handed to the carrier after the shipping limit.

    An item counts as handed over when both its shipping limit and its
    order's earliest handover time are known; it is late when the handover
    is strictly after the limit. The mean delay is over late items only.
    """
    items = delivered(fct_order_items_df).select("order_id", "seller_id", "shipping_limit_date")
    j = items.join(order_handover(raw_orders), "order_id", "left")
    known = F.col("handed_over_at").isNotNull() & F.col("shipping_limit_date").isNotNull()
    late = known & (F.col("handed_over_at") > F.col("shipping_limit_date"))
    delay = elapsed_micros("shipping_limit_date", "handed_over_at")
    g = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_items"),
        count_if(known).alias("handed_items"),
        count_if(late).alias("late_items"),
        F.sum(F.when(late, delay).cast("decimal(24,0)")).alias("_late_micros"),
    )
    return g.join(seller_states(stg_sellers), "seller_id", "left").select(
        "seller_id", "seller_state", "delivered_items", "handed_items", "late_items",
        pct("late_items", "handed_items").alias("late_share_pct"),
        mean_elapsed("_late_micros", "late_items", MICROS_PER_DAY).alias("avg_late_days"),
    )


# --- reviews and delivery -----------------------------------------------------


def delay_band(days: Column | str) -> Column:
    """Label a delivery delay in days (negative: early) with its band."""
    d = F.col(days) if isinstance(days, str) else days
    expr = None
    for label, lo, hi in DELAY_BANDS:
        if lo is None:
            cond = d <= hi
        elif hi is None:
            cond = d >= lo
        else:
            cond = d.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def delivery_delays(raw_orders: DataFrame) -> DataFrame:
    """Per delivered order id: delivery date minus estimated date, in days (negative: early).

    Repeated order rows collapse to the latest recorded delivery and the
    latest estimate; orders missing either are left out.
    """
    return (
        raw_orders.where((F.col("order_status") == DELIVERED) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("order_delivered_customer_date").alias("_delivered"),
            F.max("order_estimated_delivery_date").alias("_estimated"),
        )
        .where(F.col("_delivered").isNotNull() & F.col("_estimated").isNotNull())
        .select(
            "order_id",
            F.datediff(F.col("_delivered").cast("date"), F.col("_estimated").cast("date")).alias("delay_days"),
        )
    )


def order_review_totals(raw_reviews: DataFrame) -> DataFrame:
    """Per order id: scored reviews, their score sum and low scores; rows that repeat a review's id, order and score count once."""
    return (
        raw_reviews.where(F.col("order_id").isNotNull() & F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_reviews"),
            F.sum("review_score").alias("_score_sum"),
            count_if(F.col("review_score") <= LOW_SCORE).alias("_low"),
        )
    )


def review_score_by_delivery_delay(raw_orders: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Review score level and low-score share by how early or late the delivery came.

    The delay is that of ``delivery_delays``. Exact repeated review
    rows count once; reviews are summed per order before the join, so each
    order meets one row.
    """
    j = delivery_delays(raw_orders).join(order_review_totals(raw_reviews), "order_id", "left")
    g = j.groupBy(delay_band("delay_days").alias("delay_band")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("_reviews").alias("reviewed_orders"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.sum("_score_sum").alias("_score_sum"),
        F.coalesce(F.sum("_low"), F.lit(0)).cast("bigint").alias("_low"),
    )
    return g.select(
        "delay_band", "delivered_orders", "reviewed_orders", "reviews",
        ratio("_score_sum", "reviews").alias("avg_score"),
        pct("_low", "reviews").alias("low_score_share_pct"),
    )


# --- payments -----------------------------------------------------------------


def installment_plan_mix(fct_orders_df: DataFrame) -> DataFrame:
    """Delivered orders, revenue and order value by the longest installment plan of the order.

    Orders without payment rows form the NULL plan. The share is over all
    delivered orders; the plans are few, so the total is a window over the
    aggregated rows.
    """
    g = delivered(fct_orders_df).groupBy("max_payment_installments").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("net_item_revenue").alias("net_revenue"),
        money_sum("total_payment_value").alias("total_payment_value"),
    )
    total = F.sum("orders").over(Window.partitionBy())
    return g.select(
        "max_payment_installments", "orders",
        pct("orders", total).alias("share_of_orders_pct"),
        "net_revenue", "total_payment_value",
        ratio("net_revenue", "orders").alias("avg_order_value"),
    )


# --- repeat buying ------------------------------------------------------------


def repeat_purchase_interval_by_cohort(fct_orders_df: DataFrame) -> DataFrame:
    """Per month of first delivered order: how many persons bought again, and after how many days.

    Orders are numbered per person as in ``customer_order_gaps``; the days to
    the second order are that order's gap. The median is exact (Spark keeps
    one count per distinct number of days, a set bounded by the calendar).
    """
    second = F.max(F.when(F.col("order_sequence") == 2, F.col("purchase_date")))
    per_person = first_two_orders(fct_orders_df).groupBy("customer_unique_id").agg(
        F.min("purchase_date").alias("_first"),
        whole_days(second, F.min("purchase_date")).alias("_to_second"),
    )
    g = per_person.groupBy(month_start("_first").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count("_to_second").alias("repeat_customers"),
        exact_mean("_to_second").alias("avg_days_to_second"),
        F.median("_to_second").alias("_median"),
    )
    return g.select(
        "cohort_month", "cohort_size", "repeat_customers",
        pct("repeat_customers", "cohort_size").alias("repeat_share_pct"),
        "avg_days_to_second",
        F.col("_median").cast("decimal(20,2)").alias("median_days_to_second"),
    )


# --- cross-selling ------------------------------------------------------------


def category_cross_sell_lift(fct_order_items_df: DataFrame) -> DataFrame:
    """How much more often two categories share a delivered order than independence predicts.

    With T delivered orders holding any category, A and B holding each and
    N holding both, the expected count is A * B / T and the lift is
    N * T / (A * B); both are rounded half away from zero to 2 places with
    whole-number arithmetic, so they stay exact at any order count.
    """
    total = category_sets(fct_order_items_df).agg(F.sum("orders").cast("bigint").alias("orders_with_any"))
    pairs = attach_scalars(category_pairs(fct_order_items_df), total)
    a, b, n, t = (
        F.col(c).cast("decimal(38,0)") for c in ("orders_with_a", "orders_with_b", "orders_together", "orders_with_any")
    )
    return pairs.select(
        "category_a", "category_b", "orders_together", "orders_with_a", "orders_with_b", "orders_with_any",
        _cents_quotient(a * b, t).alias("expected_together"),
        _cents_quotient(n * t, a * b).alias("lift"),
    )


# --- delivery by region and dispatch by seller ---------------------------------


def customer_state_delivery_gap(fct_orders_df: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per customer state: delivered orders against their estimate.

    Rows of the order fact are taken as they are (a repeated customer record
    repeats its order, as in the state sales) and meet one delay per order id.
    ``avg_days_vs_estimate`` is negative when deliveries come early on average.
    """
    rows = delivered(fct_orders_df).select("order_id", "customer_state")
    j = rows.join(delivery_delays(raw_orders), "order_id")
    d = F.col("delay_days")
    g = j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_if(d > 0).alias("late_orders"),
        F.sum(d).alias("_delay_sum"),
        F.max(d).alias("max_days_late"),
    )
    return g.select(
        "customer_state", "delivered_orders", "late_orders",
        pct("late_orders", "delivered_orders").alias("late_share_pct"),
        ratio("_delay_sum", "delivered_orders").alias("avg_days_vs_estimate"),
        F.greatest(F.col("max_days_late"), F.lit(0)).cast("int").alias("max_days_late"),
    )


def order_dispatch(raw_orders: DataFrame) -> DataFrame:
    """Per order id: earliest payment approval and earliest carrier handover."""
    return (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_approved_at").alias("approved_at"),
            F.min("order_delivered_carrier_date").alias("handed_over_at"),
        )
    )


def seller_dispatch_lead_time(fct_order_items_df: DataFrame, raw_orders: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Per seller: time from payment approval to carrier handover of its delivered orders.

    Each (seller, order) counts once. Orders whose handover is recorded
    before their approval are counted apart and left out of the mean and the
    median. The median is exact over whole hours (the hour count rounded
    down), so Spark keeps one count per distinct hour value per seller.
    """
    pairs = delivered(fct_order_items_df).select("seller_id", "order_id").distinct()
    j = pairs.join(order_dispatch(raw_orders), "order_id", "left")
    known = F.col("approved_at").isNotNull() & F.col("handed_over_at").isNotNull()
    lead = elapsed_micros("approved_at", "handed_over_at")
    ok = known & (lead >= 0)
    whole_hours = F.floor(lead / F.lit(MICROS_PER_HOUR))
    g = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_if(ok).alias("timed_orders"),
        count_if(known & (lead < 0)).alias("handover_before_approval"),
        F.sum(F.when(ok, lead).cast("decimal(24,0)")).alias("_micros"),
        F.median(F.when(ok, whole_hours)).alias("_median"),
    )
    return g.join(seller_states(stg_sellers), "seller_id", "left").select(
        "seller_id", "seller_state", "delivered_orders", "timed_orders", "handover_before_approval",
        mean_elapsed("_micros", "timed_orders", MICROS_PER_HOUR).alias("avg_lead_hours"),
        F.col("_median").cast("decimal(20,2)").alias("median_lead_hours"),
    )


def category_delivery_gap_by_month(fct_order_items_df: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per purchase month and category: delivered orders against their delivery estimate.

    An order counts once in each category among its delivered items (NULL
    categories form their own group), with the delay of ``delivery_delays``.
    """
    pairs = (
        delivered(fct_order_items_df)
        .select("order_id", "purchase_month", "product_category_name")
        .distinct()
    )
    j = pairs.join(delivery_delays(raw_orders), "order_id")
    d = F.col("delay_days")
    g = j.groupBy("purchase_month", "product_category_name").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_if(d > 0).alias("late_orders"),
        F.sum(d).alias("_delay_sum"),
    )
    return g.select(
        "purchase_month", "product_category_name", "delivered_orders", "late_orders",
        pct("late_orders", "delivered_orders").alias("late_share_pct"),
        ratio("_delay_sum", "delivered_orders").alias("avg_days_vs_estimate"),
    )


def customer_second_order_category(fct_orders_df: DataFrame, fct_order_items_df: DataFrame) -> DataFrame:
    """For persons with a second delivered order: how often it holds a category of the first.

    First and second orders are those of ``customer_order_gaps``. A person
    counts once for each distinct category of the first order; ``stayed``
    counts those whose second order holds the same category. Every join is
    keyed by the person or the order, and each person brings two orders.
    """
    gaps = first_two_orders(fct_orders_df)
    cats = (
        delivered(fct_order_items_df)
        .where(F.col("product_category_name").isNotNull())
        .select("order_id", "product_category_name")
        .distinct()
    )
    firsts = gaps.where(F.col("order_sequence") == 1).select("customer_unique_id", "order_id")
    seconds = gaps.where(F.col("order_sequence") == 2).select("customer_unique_id", "order_id")
    first_cats = firsts.join(seconds.select("customer_unique_id"), "customer_unique_id", "left_semi").join(
        cats, "order_id"
    )
    second_cats = seconds.join(cats, "order_id").select(
        "customer_unique_id", "product_category_name", F.lit(1).alias("_again")
    )
    j = first_cats.join(second_cats, ["customer_unique_id", "product_category_name"], "left")
    g = j.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        F.count("_again").alias("stayed"),
    )
    return g.select(
        "product_category_name", "repeat_customers", "stayed",
        pct("stayed", "repeat_customers").alias("stay_share_pct"),
    )


def seller_review_scores(fct_order_items_df: DataFrame, raw_reviews: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Per seller: how its delivered orders are reviewed.

    Each (seller, order) counts once and meets its order's review totals, so
    an order with items from two sellers counts for both. Exact repeated
    review rows count once; reviews without a score are left out.
    """
    pairs = delivered(fct_order_items_df).select("seller_id", "order_id").distinct()
    j = pairs.join(order_review_totals(raw_reviews), "order_id", "left")
    g = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("_reviews").alias("reviewed_orders"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.sum("_score_sum").alias("_score_sum"),
        F.coalesce(F.sum("_low"), F.lit(0)).cast("bigint").alias("_low"),
    )
    return g.join(seller_states(stg_sellers), "seller_id", "left").select(
        "seller_id", "seller_state", "delivered_orders", "reviewed_orders",
        pct("reviewed_orders", "delivered_orders").alias("reviewed_share_pct"),
        "reviews",
        ratio("_score_sum", "reviews").alias("avg_score"),
        pct("_low", "reviews").alias("low_score_share_pct"),
    )


def product_return_buyers(fct_order_items_df: DataFrame, fct_orders_df: DataFrame) -> DataFrame:
    """Per product: distinct persons who bought it, and those who bought it in two or more orders.

    Built from distinct (order, product) and (order, person) pairs of
    delivered orders, then counted per (product, person) and per product:
    every step is a distinct or count aggregate with a map-side combine, so
    a product bought in a large share of all orders never sits in one task.
    """
    products = (
        delivered(fct_order_items_df)
        .where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    people = (
        delivered(fct_orders_df)
        .where(F.col("customer_unique_id").isNotNull())
        .select("order_id", "customer_unique_id")
        .distinct()
    )
    per_buyer = (
        products.join(people, "order_id")
        .groupBy("product_id", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    g = per_buyer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        count_if(F.col("_orders") >= 2).alias("return_buyers"),
    )
    return g.select(
        "product_id", "buyers", "return_buyers", pct("return_buyers", "buyers").alias("return_share_pct")
    )


def daily_order_backlog(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day: delivered orders placed, arrived, still open at its end, and open past their estimate.

    An order adds one on the day a state begins and takes one off on the day it ends; running
    sums over the calendar give the levels, so no order is expanded into its days.
    """
    day = lambda c: F.col(c).cast("date")
    known = orders.where(F.col("order_status") == "delivered").select(
        "order_id", day("order_purchase_timestamp").alias("placed"), day("order_delivered_customer_date").alias("arrived"),
        day("order_estimated_delivery_date").alias("estimate"),
    ).where("placed <= arrived").distinct()
    late_from = F.greatest("placed", F.date_add("estimate", 1))
    overdue = F.col("estimate").isNotNull() & (late_from < F.col("arrived"))
    event = lambda date, **adds: F.struct(date.alias("date_day"), *[F.lit(adds.get(c, 0)).alias(c) for c in ("placed", "arrived", "overdue")])
    events = F.array(event(F.col("placed"), placed=1), event(F.col("arrived"), arrived=1))
    late = F.array(event(late_from, overdue=1), event(F.col("arrived"), overdue=-1))
    changes = known.select(F.inline(F.when(overdue, F.concat(events, late)).otherwise(events))).groupBy("date_day").agg(
        *[F.sum(c).alias(c) for c in ("placed", "arrived", "overdue")]
    )
    # The window runs over one row per calendar day.
    so_far = Window.orderBy("date_day")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return dim_date.select("date_day").join(changes, "date_day", "left").select(
        "date_day", count("placed").alias("orders_placed"), count("arrived").alias("orders_arrived"),
        F.sum(count("placed") - count("arrived")).over(so_far).alias("open_orders"), F.sum(count("overdue")).over(so_far).alias("overdue_orders"),
    )


def review_comment_terms(reviews: DataFrame) -> DataFrame:
    """Per word of the review comments: reviews holding it, those with a score of 1 or 2, and the mean score.

    Words are runs of letters, combining marks and digits of any script, in lower case.
    """
    scored = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull()).distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"([\p{L}\p{M}\p{N}]+)")))
    return scored.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews_count"), count_if(F.col("review_score") <= 2).alias("low_score_count"),
        exact_mean("review_score").alias("avg_score"),
    ).select("word", "reviews_count", "low_score_count", pct("low_score_count", "reviews_count").alias("low_score_share_pct"), "avg_score")


def revenue_reconciliation(monthly_sales: DataFrame, items: DataFrame, stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Per month: delivered revenue in the order fact, in the item fact and with every item counted once.

    A second review or customer record repeats an order in the order fact; a repeated
    order, product or seller row repeats items in the item fact. The excess shows by how much.
    """
    orders = stg_orders.where(F.col("order_status") == "delivered")
    month_of = orders.groupBy("order_id").agg(F.min("purchase_month").alias("purchase_month"))
    once = stg_items.distinct().join(month_of, "order_id").groupBy("purchase_month").agg(money_sum("net_item_revenue").alias("single_count_revenue"))
    figures = [
        monthly_sales.select("purchase_month", F.col("net_revenue").alias("order_fact_revenue")),
        items.where(F.col("order_status") == "delivered").groupBy("purchase_month").agg(money_sum("net_item_revenue").alias("item_fact_revenue")),
        once,
    ]
    months = orders.select("purchase_month").distinct()
    for figure in figures:
        other = figure.withColumnRenamed("purchase_month", "month")
        months = months.join(other, months["purchase_month"].eqNullSafe(other["month"]), "left").drop("month")
    excess = lambda c: (F.col(c) - F.col("single_count_revenue")).cast("decimal(38,2)")
    return months.select("*", excess("order_fact_revenue").alias("order_fact_excess"), excess("item_fact_revenue").alias("item_fact_excess"))
