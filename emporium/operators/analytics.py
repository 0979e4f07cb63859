"""Further sales, customer, payment, review and delivery analyses over the marts.

These answer the follow-up questions a data team asks of the same facts:
who sells, how customers pay and rate, how fast orders arrive, how revenue
grows and returns, and where it flows. Each is a plain aggregation of the
facts; per-person work is bounded by the calendar, and every window runs
over already aggregated rows or inside a bounded partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import (
    MICROS_PER_DAY,
    count_if,
    elapsed_micros,
    exact_mean,
    mean_elapsed,
    money_sum,
    month_offset,
    month_start,
    pct,
    ratio,
    sum_if,
    whole_days,
)
from emporium.operators import metrics
from emporium.operators.marts import canceled, delivered
from emporium.operators.ranking import attach_scalars, number_within, quintile_scores
from emporium.session import cut_lineage

# Largest list price of each band, from above the one before.
PRICE_BANDS = [25, 50, 100, 250, 500, 1000]

# Discount bands: label and the (exclusive lower, inclusive upper) bounds of
# the rate; 'none' is exactly 0, rates outside 0..1 are 'invalid' and NULL is
# 'unknown'.
DISCOUNT_BANDS = [
    ("up_to_10", 0, 0.10),
    ("up_to_25", 0.10, 0.25),
    ("up_to_50", 0.25, 0.50),
    ("over_50", 0.50, 1),
]

TOP_PRODUCTS_PER_MONTH = 10


# --- sellers, states, categories ---------------------------------------------


def seller_states(stg_sellers: DataFrame) -> DataFrame:
    """One state per seller id from the seller catalog (the largest, when records disagree).

    An item's ``seller_state`` is joined from its seller's records, so the
    largest state over a seller's items is the largest over its records.
    Taking it from the catalog after a rollup keeps the rollup over item rows
    a hash aggregate: a string ``max`` would force a sort-based one.
    """
    return stg_sellers.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))


def seller_performance(fct_order_items_df: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Delivered item sales, revenue, profit and margin per seller."""
    g = metrics.item_measures(delivered(fct_order_items_df), "seller_id")
    return g.join(seller_states(stg_sellers), "seller_id", "left").select(
        "seller_id", "seller_state", *metrics.ITEM_MEASURES
    )


def freight_share_by_state(fct_order_items_df: DataFrame) -> DataFrame:
    """Freight relative to delivered item revenue per seller state."""
    g = delivered(fct_order_items_df).groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("items_sold"),
        money_sum("net_item_revenue").alias("net_revenue"),
        money_sum("freight_value").alias("freight_value"),
    )
    return g.select(
        "seller_state", "items_sold", "net_revenue", "freight_value",
        pct("freight_value", "net_revenue").alias("freight_share_pct"),
        ratio("freight_value", "items_sold").alias("avg_freight_per_item"),
    )


def state_sales(fct_orders_df: DataFrame) -> DataFrame:
    """The headline order measures per customer state."""
    return metrics.order_measures(fct_orders_df, "customer_state")


def state_to_state_flows(fct_order_items_with_customer: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Delivered items, orders, revenue and freight from each seller state to each customer state.

    Expects the item fact carrying its order's ``customer_id``; every
    customer record with that id contributes one row.
    """
    customers = stg_customers.select("customer_id", "customer_state")
    rows = delivered(fct_order_items_with_customer).join(customers, "customer_id", "left")
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.count_distinct("order_id").alias("orders_count"),
        money_sum("net_item_revenue").alias("net_revenue"),
        money_sum("freight_value").alias("freight_value"),
    )


def canceled_revenue_by_category(fct_order_items_df: DataFrame) -> DataFrame:
    """Items, orders and net revenue lost to cancellations per category."""
    g = canceled(fct_order_items_df).groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("canceled_items"),
        F.count_distinct("order_id").alias("canceled_orders"),
        money_sum("net_item_revenue").alias("lost_net_revenue"),
    )
    total = F.sum("lost_net_revenue").over(Window.partitionBy())
    return g.withColumn("lost_share_pct", pct("lost_net_revenue", total))


def discount_band(rate: str = "discount_rate"):
    r = F.col(rate)
    expr = F.when(r.isNull(), "unknown").when((r < 0) | (r > 1), "invalid").when(r == 0, "none")
    for label, lo, hi in DISCOUNT_BANDS:
        expr = expr.when((r > lo) & (r <= hi), label)
    return expr


def discount_band_performance(fct_order_items_df: DataFrame) -> DataFrame:
    """Delivered items, revenue, discount and margin per discount band."""
    g = (
        delivered(fct_order_items_df)
        .withColumn("discount_band", discount_band())
        .groupBy("discount_band")
        .agg(
            F.count(F.lit(1)).alias("items_sold"),
            money_sum("net_item_revenue").alias("net_revenue"),
            money_sum("discount_amount").alias("total_discount_amount"),
            money_sum("gross_profit").alias("gross_profit"),
        )
    )
    return g.withColumn("gross_margin_pct", pct("gross_profit", "net_revenue"))


def price_band(price: str = "price"):
    p = F.col(price)
    expr = F.when(p.isNull(), "unknown").when(p <= 0, "invalid")
    for most in PRICE_BANDS:
        expr = expr.when(p <= most, f"up_to_{most}")
    return expr.otherwise(f"over_{PRICE_BANDS[-1]}")


def category_price_bands(fct_order_items_df: DataFrame) -> DataFrame:
    """Delivered items, revenue, discount and margin per category and band of the item's own price.

    Shows where discounts and margins concentrate. Items without a category form a group of their own.
    """
    g = (
        delivered(fct_order_items_df)
        .groupBy("product_category_name", price_band().alias("price_band"))
        .agg(
            F.count(F.lit(1)).alias("items_sold"),
            money_sum("price").alias("gross_item_revenue"),
            money_sum("discount_amount").alias("total_discount_amount"),
            money_sum("net_item_revenue").alias("net_revenue"),
            money_sum("gross_profit").alias("gross_profit"),
        )
    )
    return g.withColumns(
        {
            "discount_pct": pct("total_discount_amount", "gross_item_revenue"),
            "gross_margin_pct": pct("gross_profit", "net_revenue"),
        }
    )


def category_sets(fct_order_items_df: DataFrame) -> DataFrame:
    """Each distinct set of categories found in delivered orders, with its order count.

    A set holds an order's distinct non-NULL categories, sorted; orders with
    none are left out. Sets are bounded by the catalog, and ``collect_set``
    is combined on the map side, so a very large order stays cheap.
    """
    return (
        delivered(fct_order_items_df)
        .where(F.col("product_category_name").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name")).alias("cats"))
        .groupBy("cats")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def category_pairs(fct_order_items_df: DataFrame) -> DataFrame:
    """How often two categories are bought in the same delivered order.

    Each order is reduced to its set of categories, and identical sets are
    counted together before any pair is formed, so pairs are generated once
    per distinct category set (bounded by the catalog), never once per order.
    """
    sets = category_sets(fct_order_items_df)
    with_each = (
        sets.select(F.explode("cats").alias("category"), "orders")
        .groupBy("category")
        .agg(F.sum("orders").alias("orders_with"))
    )
    n = F.size("cats")
    pairs_expr = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice("cats", i + 1, F.greatest(n - i, F.lit(0))),
                lambda b: F.struct(F.element_at("cats", i).alias("category_a"), b.alias("category_b")),
            ),
        )
    )
    pairs = (
        sets.where(n >= 2)
        .select(F.inline(pairs_expr), "orders")
        .groupBy("category_a", "category_b")
        .agg(F.sum("orders").cast("bigint").alias("orders_together"))
    )
    a = with_each.select(F.col("category").alias("category_a"), F.col("orders_with").cast("bigint").alias("orders_with_a"))
    b = with_each.select(F.col("category").alias("category_b"), F.col("orders_with").cast("bigint").alias("orders_with_b"))
    out = pairs.join(a, "category_a").join(b, "category_b")
    return out.select(
        "category_a", "category_b", "orders_together", "orders_with_a", "orders_with_b",
        pct("orders_together", "orders_with_a").alias("share_of_a_pct"),
    )


def category_yoy_growth(monthly_category_df: DataFrame) -> DataFrame:
    """Year-over-year revenue growth per category and calendar month.

    Joins the month-and-category table to itself shifted by twelve months;
    both sides are aggregated rows. Categories match exactly, NULL to NULL.
    """
    cur = monthly_category_df.where(F.col("purchase_month").isNotNull()).select(
        "purchase_month", "product_category_name", "net_revenue"
    )
    prev = cur.select(
        F.add_months("purchase_month", 12).alias("p_month"),
        F.col("product_category_name").alias("p_cat"),
        F.col("net_revenue").alias("prev_year_net_revenue"),
    )
    joined = cur.join(
        prev,
        (cur["purchase_month"] == prev["p_month"]) & cur["product_category_name"].eqNullSafe(prev["p_cat"]),
        "left",
    )
    growth = pct(F.col("net_revenue") - F.col("prev_year_net_revenue"), F.col("prev_year_net_revenue"))
    return joined.select(
        F.year("purchase_month").alias("year"),
        F.month("purchase_month").alias("month_number"),
        "product_category_name",
        "net_revenue",
        "prev_year_net_revenue",
        growth.alias("yoy_growth_pct"),
    )


def top_products_by_month(
    fct_order_items_df: DataFrame, stg_products: DataFrame, top: int = TOP_PRODUCTS_PER_MONTH
) -> DataFrame:
    """The ``top`` products by delivered revenue in each month, ties included.

    The rank filter lets Spark keep only each month's leading products on
    the map side before the exchange. The name is looked up afterwards for
    the few products kept: every listing of a sold product joins to each of
    its item rows, so the largest name over the month's rows is the largest
    name over the product's listings.
    """
    rows = delivered(fct_order_items_df).where(
        F.col("purchase_month").isNotNull() & F.col("product_id").isNotNull()
    )
    g = rows.groupBy("purchase_month", "product_id").agg(
        money_sum("net_item_revenue").alias("net_revenue"),
        F.count(F.lit(1)).alias("items_sold"),
    ).where(F.col("net_revenue").isNotNull())
    rank = F.rank().over(Window.partitionBy("purchase_month").orderBy(F.col("net_revenue").desc()))
    leaders = g.withColumn("product_rank", rank.cast("int")).where(F.col("product_rank") <= top)
    names = stg_products.groupBy("product_id").agg(F.max("product_name").alias("product_name"))
    return leaders.join(names, "product_id", "left").select(
        "purchase_month", "product_id", "product_name", "net_revenue", "items_sold", "product_rank"
    )


# --- orders -----------------------------------------------------------------


def order_size_distribution(fct_orders_df: DataFrame) -> DataFrame:
    """Delivered orders and revenue by number of items in the order."""
    g = delivered(fct_orders_df).groupBy("items_count").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("net_item_revenue").alias("net_revenue"),
    )
    total = F.sum("orders").over(Window.partitionBy())
    return g.select(
        "items_count", "orders",
        pct("orders", total).alias("share_of_orders_pct"),
        "net_revenue",
        ratio("net_revenue", "orders").alias("avg_order_value"),
    )


def cumulative_monthly_revenue(monthly_sales_df: DataFrame) -> DataFrame:
    """Monthly revenue with running all-time and year-to-date totals (one row per month)."""
    m = monthly_sales_df.where(F.col("purchase_month").isNotNull()).select("purchase_month", "net_revenue")
    upto = Window.orderBy("purchase_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = (
        Window.partitionBy(F.year("purchase_month"))
        .orderBy("purchase_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return m.select(
        "purchase_month",
        "net_revenue",
        F.sum("net_revenue").over(upto).cast("decimal(38,2)").alias("cumulative_net_revenue"),
        F.sum("net_revenue").over(ytd).cast("decimal(38,2)").alias("ytd_net_revenue"),
    ).orderBy("purchase_month")


def delivery_timeliness(raw_orders: DataFrame) -> DataFrame:
    """On-time delivery rate and average delivery time per purchase month.

    Exact repeated export rows count once. An order is late when the
    delivery's calendar date is after the estimate's.
    """
    c = F.col
    rows = raw_orders.where(
        (c("order_status") == "delivered")
        & c("order_purchase_timestamp").isNotNull()
        & c("order_delivered_customer_date").isNotNull()
        & c("order_estimated_delivery_date").isNotNull()
    ).distinct()
    micros = elapsed_micros("order_purchase_timestamp", "order_delivered_customer_date")
    late = c("order_delivered_customer_date").cast("date") > c("order_estimated_delivery_date").cast("date")
    g = rows.groupBy(month_start("order_purchase_timestamp").alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        count_if(late).alias("late_orders"),
        F.sum(micros.cast("decimal(24,0)")).alias("_micros"),
    )
    return g.select(
        "purchase_month", "delivered_orders", "late_orders",
        pct(F.col("delivered_orders") - F.col("late_orders"), "delivered_orders").alias("on_time_pct"),
        mean_elapsed("_micros", "delivered_orders", MICROS_PER_DAY).alias("avg_delivery_days"),
    )


def payment_reconciliation(items_agg: DataFrame, payments_agg: DataFrame) -> DataFrame:
    """Compare each order's payments with its item revenue plus freight.

    Both sides are already one row per order on the same key, so the full
    outer join reuses their partitioning.
    """
    items = items_agg.select(
        "order_id",
        (F.coalesce("net_item_revenue", F.lit(0)) + F.coalesce("total_freight_value", F.lit(0)))
        .cast("decimal(38,2)")
        .alias("due"),
    )
    paid = payments_agg.select("order_id", F.col("total_payment_value").cast("decimal(38,2)").alias("paid"))
    j = items.join(paid, "order_id", "full")
    diff = (F.col("paid") - F.col("due")).cast("decimal(38,2)")
    status = (
        F.when(F.col("due").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payment")
        .when(diff == 0, "match")
        .when(diff < 0, "underpaid")
        .otherwise("overpaid")
    )
    return j.select("order_id", "due", "paid", diff.alias("difference"), status.alias("status"))


def payment_type_mix(raw_payments: DataFrame) -> DataFrame:
    """Payment rows, orders, value and installments per payment type."""
    g = raw_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders_count"),
        money_sum("payment_value").alias("total_value"),
        exact_mean("payment_installments").alias("avg_installments"),
    )
    total = F.sum("total_value").over(Window.partitionBy())
    return g.select(
        "payment_type", "payment_rows", "orders_count", "total_value",
        pct("total_value", total).alias("value_share_pct"), "avg_installments",
    )


# --- reviews ----------------------------------------------------------------


def category_review_scores(fct_order_items_df: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Review score level and share of low scores (1 or 2) per category."""
    pairs = delivered(fct_order_items_df).select("order_id", "product_category_name").distinct()
    reviews = raw_reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    j = pairs.join(reviews, "order_id")
    g = j.groupBy("product_category_name").agg(
        F.count_distinct("order_id").alias("reviewed_orders"),
        F.count(F.lit(1)).alias("reviews"),
        exact_mean("review_score").alias("avg_score"),
        count_if(F.col("review_score") <= 2).alias("_low"),
    )
    return g.select(
        "product_category_name", "reviewed_orders", "reviews", "avg_score",
        pct("_low", "reviews").alias("low_score_share_pct"),
    )


def review_response_times(stg_reviews: DataFrame) -> DataFrame:
    """Review answer speed per month of review creation."""
    d = F.col("review_answer_days")
    g = stg_reviews.groupBy(month_start("review_creation_date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(d).alias("answered"),
        exact_mean(d).alias("avg_answer_days"),
        count_if(d.between(0, 2)).alias("_fast"),
        count_if(d < 0).alias("answered_before_created"),
    )
    return g.select(
        "review_month", "reviews", "answered", "avg_answer_days",
        pct("_fast", "answered").alias("within_two_days_pct"), "answered_before_created",
    )


# --- persons over time ------------------------------------------------------


def person_month_revenue(fct_orders_df: DataFrame) -> DataFrame:
    """Per person and active month: revenue, cohort month and month offset.

    Orders are first summed per (person, month); the months of one person,
    bounded by the calendar, are then gathered to find the cohort. No
    person's orders are ever collected into one group.
    """
    rows = delivered(fct_orders_df).where(
        F.col("customer_unique_id").isNotNull() & F.col("purchase_month").isNotNull()
    )
    monthly = rows.groupBy("customer_unique_id", "purchase_month").agg(
        money_sum("net_item_revenue").alias("revenue")
    )
    per_person = monthly.groupBy("customer_unique_id").agg(
        F.min("purchase_month").alias("cohort_month"),
        F.collect_list(F.struct("purchase_month", "revenue")).alias("months"),
    )
    out = per_person.select("customer_unique_id", "cohort_month", F.inline("months"))
    return out.withColumn("month_number", month_offset("purchase_month", "cohort_month"))


def new_vs_returning_monthly(fct_orders_df: DataFrame) -> DataFrame:
    """Monthly active persons and revenue split into new and returning buyers."""
    pm = person_month_revenue(fct_orders_df)
    is_new = F.col("month_number") == 0
    return pm.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        count_if(is_new).alias("new_customers"),
        count_if(~is_new).alias("returning_customers"),
        sum_if(is_new, "revenue").alias("new_net_revenue"),
        sum_if(~is_new, "revenue").alias("returning_net_revenue"),
    )


def cohort_revenue_retention(fct_orders_df: DataFrame, fct_cohort_retention_df: DataFrame) -> DataFrame:
    """Revenue of each cohort per month offset, relative to its first month."""
    rev = (
        person_month_revenue(fct_orders_df)
        .groupBy("cohort_month", "month_number")
        .agg(money_sum("revenue").alias("revenue"))
    )
    r = fct_cohort_retention_df.select("cohort_month", "month_number", "active_customers")
    j = r.join(rev, ["cohort_month", "month_number"], "left")
    first = F.max(F.when(F.col("month_number") == 0, F.col("revenue"))).over(Window.partitionBy("cohort_month"))
    j = j.withColumn("first_month_revenue", first.cast("decimal(38,2)"))
    return j.select(
        "cohort_month", "month_number", "active_customers", "revenue", "first_month_revenue",
        pct("revenue", "first_month_revenue").alias("revenue_retention_pct"),
    ).orderBy("cohort_month", "month_number")


def customer_order_gaps(fct_orders_df: DataFrame) -> DataFrame:
    """Number each person's delivered orders in time and measure the days since the previous one.

    Orders are numbered within (person, purchase day) by order id, and each
    day learns from a per-person table of active days (bounded by the
    calendar) how many orders came before it and which day was the previous
    one. No window ever holds all of a person's orders, and a person-day
    of any size is numbered in ranges (``number_within``). The (person, order, day) table is read several
    times, so it is computed once into the checkpoint folder.
    """
    orders = cut_lineage(
        delivered(fct_orders_df)
        .where(F.col("customer_unique_id").isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("purchase_date").alias("purchase_date"))
    )
    days = orders.groupBy("customer_unique_id", "purchase_date").agg(F.count(F.lit(1)).alias("_day_orders"))
    person = Window.partitionBy("customer_unique_id").orderBy("purchase_date")
    days = days.select(
        "customer_unique_id",
        "purchase_date",
        F.coalesce(
            F.sum("_day_orders").over(person.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lag("purchase_date").over(person).alias("_prev_day"),
    )
    numbered = number_within(orders, ["customer_unique_id", "purchase_date"], "order_id", "_n")
    j = numbered.join(days, ["customer_unique_id", "purchase_date"])
    gap = F.when(F.col("_n") > 1, F.lit(0)).otherwise(whole_days("purchase_date", "_prev_day"))
    return j.select(
        "customer_unique_id", "order_id", "purchase_date",
        (F.col("_before") + F.col("_n")).cast("int").alias("order_sequence"),
        gap.cast("int").alias("days_since_previous"),
    )


def first_two_orders(fct_orders_df: DataFrame) -> DataFrame:
    """Each person's first and second delivered order, in the order of ``customer_order_gaps``.

    Spark keeps two orders per person and task before the shuffle.
    """
    orders = (
        delivered(fct_orders_df)
        .where(F.col("customer_unique_id").isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("purchase_date").alias("purchase_date"))
    )
    in_time = Window.partitionBy("customer_unique_id").orderBy("purchase_date", "order_id")
    return orders.withColumn("order_sequence", F.row_number().over(in_time)).where(F.col("order_sequence") <= 2)


def customer_rfm_segments(fct_customer_value_df: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores of 1 to 5 for every person.

    A score is ``1 + floor(5 * persons ranked strictly below / persons)``;
    ties share a score. For recency, persons with more days rank below; unknown days
    are not more than any number. The ranks are exact and computed without a global
    single-task sort (see ``emporium.operators.ranking``).
    """
    people = cut_lineage(
        fct_customer_value_df.select("customer_unique_id", "last_purchase_date", "orders_count", "net_revenue")
    )
    latest = people.agg(F.max("last_purchase_date").alias("_latest"))
    base = attach_scalars(people, latest).select(
        "customer_unique_id",
        whole_days("_latest", "last_purchase_date").alias("recency_days"),
        F.col("orders_count").alias("frequency"),
        F.col("net_revenue").alias("monetary"),
    )
    scored = quintile_scores(
        base, {"r_score": ("recency_days", True), "f_score": ("frequency", False), "m_score": ("monetary", False)}
    )
    return scored.withColumn("rfm_code", F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]))


def zip_geo_sales(fct_orders_with_zip: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Delivered orders and revenue per customer zip prefix, with the prefix's map position.

    Expects the order fact carrying ``customer_zip_code_prefix`` of its
    joined customer record. The geolocation rollup has one row per prefix,
    so joining it never adds rows.
    """
    g = delivered(fct_orders_with_zip).groupBy("customer_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        money_sum("net_item_revenue").alias("net_revenue"),
    )
    geo = stg_geolocation.withColumnRenamed("zip_code_prefix", "customer_zip_code_prefix")
    return g.join(geo, "customer_zip_code_prefix", "left").select(
        "customer_zip_code_prefix", "delivered_orders", "net_revenue",
        "avg_lat", "avg_lng", "geolocation_city", "geolocation_state",
    )
