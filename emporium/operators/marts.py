"""Mart layer: the order and item facts, the calendar, customer value and cohorts.

Child tables (items, payments) are aggregated to ``order_id`` before they
are joined, so a join never multiplies money. Reviews are joined without
aggregation: a second review of an order repeats that order, exactly as the
documented business logic does, and the quality reports expose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import (
    MONEY,
    key_digest,
    money_sum,
    month_offset,
    month_start,
    pct,
    ratio,
    whole_days,
)

DELIVERED = "delivered"
CANCELED = "canceled"

FCT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_status", "purchase_date", "purchase_month",
    "is_delivered", "is_canceled", "customer_unique_id", "customer_age_group",
    "customer_city", "customer_state", "customer_segment", "items_count",
    "products_count", "sellers_count", "gross_item_revenue", "total_discount_amount",
    "net_item_revenue", "total_freight_value", "payment_parts_count",
    "total_payment_value", "max_payment_installments", "review_score",
    "has_review_comment", "review_answer_days",
]

FCT_ORDER_ITEMS_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
    "price", "freight_value", "discount_rate", "discount_amount", "net_item_revenue",
    "order_status", "purchase_date", "purchase_month", "is_delivered", "is_canceled",
    "product_category_name", "product_name", "product_brand", "cost",
    "product_weight_kg", "product_volume_cm3", "seller_city", "seller_state",
    "seller_age_group", "gross_profit",
]


def delivered(df: DataFrame) -> DataFrame:
    """Rows of a fact whose order is delivered.

    Tests the raw status rather than the derived flag so the predicate
    reaches the order scan.
    """
    return df.where(F.col("order_status") == DELIVERED)


def canceled(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_status") == CANCELED)


def order_items_agg(stg_items: DataFrame) -> DataFrame:
    """Per order: item rows, distinct products and sellers, and money sums.

    The ids of an order are gathered as sets of digests, so items are combined before the one shuffle. Distinct
    counts would shuffle every item three times. A set is never larger than the catalog.
    """
    distinct = lambda key: F.size(F.collect_set(key_digest(key))).cast("bigint")
    return stg_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        distinct("product_id").alias("products_count"),
        distinct("seller_id").alias("sellers_count"),
        money_sum("price").alias("gross_item_revenue"),
        money_sum("discount_amount").alias("total_discount_amount"),
        money_sum("net_item_revenue").alias("net_item_revenue"),
        money_sum("freight_value").alias("total_freight_value"),
    )


def fct_orders(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    items_agg: DataFrame,
    stg_payments: DataFrame,
    stg_reviews: DataFrame,
    extra_customer_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Every order row with its customer, item totals, payment totals and review.

    The three ``order_id`` joins are written together so they share one
    partitioning of the orders; the customer join, on another key, comes last.
    Unmatched sides stay NULL. ``extra_customer_columns`` carries more
    attributes of the joined customer record after the standard columns.
    """
    reviews = stg_reviews.select("order_id", "review_score", "has_review_comment", "review_answer_days")
    customers = stg_customers.select(
        "customer_id", "customer_unique_id", "customer_age_group",
        "customer_city", "customer_state", "customer_segment", *extra_customer_columns,
    )
    joined = (
        stg_orders.join(items_agg, "order_id", "left")
        .join(stg_payments, "order_id", "left")
        .join(reviews, "order_id", "left")
        .join(customers, "customer_id", "left")
    )
    return joined.select(*FCT_ORDERS_COLUMNS, *extra_customer_columns)


def customer_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Order rows with the person who bought, for questions on who ordered when.

    Items, payments and reviews can only repeat such rows, so they are not read.
    """
    persons = stg_customers.select("customer_id", "customer_unique_id")
    return stg_orders.join(persons, "customer_id", "left").select(
        "order_id", "customer_unique_id", "order_status", "purchase_date", "purchase_month"
    )


def fct_order_items(
    stg_items: DataFrame,
    stg_orders: DataFrame,
    stg_products: DataFrame,
    stg_sellers: DataFrame,
    extra_order_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Every item row with its order, product and seller attributes and gross profit.

    ``price`` is the item's own price; ``gross_profit`` is net revenue minus
    the product's cost and is NULL when either is missing. Products and
    sellers are catalog-sized; Spark broadcasts them when their measured size
    is below the broadcast threshold and shuffles otherwise.
    ``extra_order_columns`` carries more attributes of the joined order row.
    """
    orders = stg_orders.select(
        "order_id", "order_status", "purchase_date", "purchase_month", "is_delivered", "is_canceled",
        *extra_order_columns,
    )
    products = stg_products.select(
        "product_id", "product_category_name", "product_name", "product_brand", "cost",
        "product_weight_kg", "product_volume_cm3",
    )
    sellers = stg_sellers.select("seller_id", "seller_city", "seller_state", "seller_age_group")
    joined = (
        stg_items.join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    profit = F.round(F.col("net_item_revenue") - F.col("cost"), 2).cast(MONEY)
    return joined.withColumn("gross_profit", profit).select(*FCT_ORDER_ITEMS_COLUMNS, *extra_order_columns)


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last purchase date, days without orders included.

    Only the two bounds leave the scan; the day series is generated from
    them, so its size depends on the calendar span, not on the data volume.
    """
    bounds = stg_orders.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        month_start(d).alias("month_start"),
        F.quarter(d).alias("quarter"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
    )


def person_measures() -> list:
    """Per-person order measures shared by the customer-value relations."""
    n_orders = F.count_distinct(key_digest("order_id"))
    return [
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        n_orders.alias("orders_count"),
        money_sum("net_item_revenue").alias("net_revenue"),
    ]


def person_derived(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "is_repeat_customer": F.when(F.col("orders_count") > 1, 1).otherwise(0).cast("int"),
            "customer_lifetime_days": whole_days("last_purchase_date", "first_purchase_date"),
            "avg_order_value": ratio("net_revenue", "orders_count"),
        }
    )


def fct_customer_value(fct_orders_df: DataFrame) -> DataFrame:
    """Per person (non-NULL ``customer_unique_id``) value over delivered orders.

    Attributes are each the largest non-NULL value, taken independently.
    """
    rows = delivered(fct_orders_df).where(F.col("customer_unique_id").isNotNull())
    g = rows.groupBy("customer_unique_id").agg(
        *person_measures(),
        F.max("customer_segment").alias("customer_segment"),
        F.max("customer_age_group").alias("customer_age_group"),
        F.max("customer_state").alias("customer_state"),
    )
    g = person_derived(g).withColumns(
        {
            "cohort_month": month_start("first_purchase_date"),
            "customer_type": F.when(F.col("orders_count") > 1, "repeat_customer").otherwise(
                "one_time_customer"
            ),
        }
    )
    return g.select(
        "customer_unique_id", "first_purchase_date", "cohort_month", "last_purchase_date",
        "orders_count", "is_repeat_customer", "customer_type", "customer_lifetime_days",
        "net_revenue", "avg_order_value", "customer_segment", "customer_age_group", "customer_state",
    )


def person_active_months(orders: DataFrame) -> DataFrame:
    """Per person, the sorted distinct months with a delivered order.

    One exchange on the person. The set of months is bounded by the calendar
    span, so even a person with a very large share of orders forms a small
    group, and partial aggregation removes repeats before the shuffle.
    """
    rows = delivered(orders).where(
        F.col("customer_unique_id").isNotNull() & F.col("purchase_month").isNotNull()
    )
    return rows.groupBy("customer_unique_id").agg(
        F.array_sort(F.collect_set("purchase_month")).alias("months")
    )


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (person, month) pairs with a delivered order."""
    return person_active_months(orders).select(
        "customer_unique_id", F.explode("months").alias("order_month")
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Each person's first month with a delivered order."""
    return person_active_months(orders).select(
        "customer_unique_id", F.element_at("months", 1).alias("cohort_month")
    )


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Each active (person, month) tagged with the cohort month and the month offset."""
    pm = person_active_months(orders)
    rows = pm.select(
        "customer_unique_id",
        F.element_at("months", 1).alias("cohort_month"),
        F.explode("months").alias("order_month"),
    )
    return rows.withColumn("month_number", month_offset("order_month", "cohort_month"))


def fct_cohort_retention(cohort_activity_df: DataFrame) -> DataFrame:
    """Active persons per cohort and month offset, cohort size and retention rate.

    Offsets without activity have no row. The window runs over the
    aggregated cohort rows, at most one per month offset.
    """
    counts = cohort_activity_df.groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        counts.withColumn("cohort_size", size)
        .withColumn("retention_rate_pct", pct("active_customers", "cohort_size"))
        .select("cohort_month", "month_number", "active_customers", "cohort_size", "retention_rate_pct")
        .orderBy(F.col("cohort_month").asc_nulls_last(), F.col("month_number").asc_nulls_last())
    )
