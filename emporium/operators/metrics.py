"""Business metrics over the two facts.

Each family of measures is defined once and takes its grouping keys, so
the overall figure and its monthly, state or category breakdowns always
agree. Revenue and profit count delivered orders only; canceled orders feed
the cancellation rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import (
    count_if,
    exact_mean,
    key_digest,
    money_sum,
    pct,
    ratio,
    sum_if,
)
from emporium.operators import marts
from emporium.operators.marts import delivered

ORDER_MEASURES = [
    "total_orders", "delivered_orders", "canceled_orders", "cancellation_rate_pct",
    "net_revenue", "gross_item_revenue", "total_discount_amount", "total_freight_value", "aov",
]

ITEM_MEASURES = [
    "items_sold", "orders_count", "net_revenue", "gross_profit", "gross_margin_pct", "avg_item_revenue",
]

CUSTOMER_VALUE = [
    "customer_unique_id", "first_purchase_date", "last_purchase_date", "orders_count",
    "is_repeat_customer", "customer_lifetime_days", "net_revenue", "avg_order_value",
]


def order_measures(fct_orders_df: DataFrame, *keys: str) -> DataFrame:
    """Order counts, cancellation rate, delivered money sums and AOV per group.

    Rows are counted as they are in the order fact: a repeated row or a
    second review counts again. An order without items counts as delivered
    but adds no money.
    """
    is_delivered = F.col("is_delivered") == 1
    aggs = [
        F.count(F.lit(1)).alias("total_orders"),
        count_if(is_delivered).alias("delivered_orders"),
        count_if(F.col("is_canceled") == 1).alias("canceled_orders"),
        sum_if(is_delivered, "net_item_revenue").alias("net_revenue"),
        sum_if(is_delivered, "gross_item_revenue").alias("gross_item_revenue"),
        sum_if(is_delivered, "total_discount_amount").alias("total_discount_amount"),
        sum_if(is_delivered, "total_freight_value").alias("total_freight_value"),
    ]
    g = fct_orders_df.groupBy(*keys).agg(*aggs) if keys else fct_orders_df.agg(*aggs)
    g = g.withColumns(
        {
            "cancellation_rate_pct": pct("canceled_orders", "total_orders"),
            "aov": ratio("net_revenue", "delivered_orders"),
        }
    )
    return g.select(*keys, *ORDER_MEASURES)


def item_measures(items: DataFrame, *keys: str, extra: dict | None = None) -> DataFrame:
    """Item rows, distinct orders, revenue, profit, margin and revenue per item per group.

    An item without a cost adds revenue but no profit. ``extra`` maps names
    to more aggregate columns, placed after the keys.
    """
    g = items.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in (extra or {}).items()],
        F.count(F.lit(1)).alias("items_sold"),
        F.count_distinct(key_digest("order_id")).alias("orders_count"),
        money_sum("net_item_revenue").alias("net_revenue"),
        money_sum("gross_profit").alias("gross_profit"),
    )
    g = g.withColumns(
        {
            "gross_margin_pct": pct("gross_profit", "net_revenue"),
            "avg_item_revenue": ratio("net_revenue", "items_sold"),
        }
    )
    return g.select(*keys, *(extra or {}), *ITEM_MEASURES)


def executive_overview(fct_orders_df: DataFrame) -> DataFrame:
    """One row of headline order counts, cancellation rate, revenue sums and AOV."""
    return order_measures(fct_orders_df)


def monthly_sales(fct_orders_df: DataFrame) -> DataFrame:
    """The headline measures per purchase month, in month order."""
    return order_measures(fct_orders_df, "purchase_month").orderBy(F.col("purchase_month").asc_nulls_last())


def category_performance(fct_order_items_df: DataFrame) -> DataFrame:
    """Delivered item measures per product category, highest profit first."""
    return item_measures(delivered(fct_order_items_df), "product_category_name").orderBy(
        F.col("gross_profit").desc_nulls_first()
    )


def monthly_category_performance(fct_order_items_df: DataFrame) -> DataFrame:
    """Delivered item measures per month and category."""
    return item_measures(delivered(fct_order_items_df), "purchase_month", "product_category_name").orderBy(
        F.col("purchase_month").asc_nulls_last(), F.col("net_revenue").desc_nulls_first()
    )


def monthly_category_share(fct_order_items_df: DataFrame) -> DataFrame:
    """Each category's share of its month's revenue and its revenue rank in the month."""
    return share_of_month(item_measures(delivered(fct_order_items_df), "purchase_month", "product_category_name"))


def share_of_month(m: DataFrame) -> DataFrame:
    """Shares and ranks within the month, from the item measures per month and category.

    A NULL revenue ranks first, as the highest value. The windows run over
    the aggregated month-and-category rows only.
    """
    month = Window.partitionBy("purchase_month")
    total = F.sum("net_revenue").over(month).cast("decimal(38,2)")
    rank = F.rank().over(month.orderBy(F.col("net_revenue").desc_nulls_first())).cast("int")
    out = m.withColumns({"monthly_total_revenue": total, "category_rank_by_revenue": rank})
    out = out.withColumn("category_revenue_share_pct", pct("net_revenue", "monthly_total_revenue"))
    return out.select(
        "purchase_month", "product_category_name", "items_sold", "orders_count", "net_revenue",
        "monthly_total_revenue", "category_revenue_share_pct", "category_rank_by_revenue",
        "gross_profit", "gross_margin_pct", "avg_item_revenue",
    ).orderBy(F.col("purchase_month").asc_nulls_last(), F.col("category_rank_by_revenue").asc_nulls_last())


def customer_value(fct_orders_df: DataFrame) -> DataFrame:
    """Per-person delivered value, with all orders lacking a person as one NULL group."""
    rows = delivered(fct_orders_df)
    g = rows.groupBy("customer_unique_id").agg(*marts.person_measures())
    return marts.person_derived(g).select(CUSTOMER_VALUE)


def customer_value_from_marts(fct_customer_value_df: DataFrame, fct_orders_df: DataFrame) -> DataFrame:
    """The same rows as ``customer_value``: persons as in their mart, and the group of orders lacking a person."""
    return fct_customer_value_df.select(CUSTOMER_VALUE).unionByName(customer_value(fct_orders_df.where(F.col("customer_unique_id").isNull())))


def repeat_customer_contribution(customer_value_df: DataFrame) -> DataFrame:
    """One-time versus repeat buyers: their shares of persons and of revenue.

    ``avg_customer_aov`` is the plain mean of the per-person rounded AOVs.
    The grand totals are taken over the (at most two) grouped rows.
    """
    typed = customer_value_df.withColumn(
        "customer_type",
        F.when(F.col("orders_count") == 1, "one_time_customer").otherwise("repeat_customer"),
    )
    g = typed.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers_count"),
        money_sum("net_revenue").alias("net_revenue"),
        exact_mean("avg_order_value").alias("avg_customer_aov"),
    )
    everything = Window.partitionBy()
    g = g.withColumns(
        {
            "customers_share_pct": pct("customers_count", F.sum("customers_count").over(everything)),
            "revenue_share_pct": pct("net_revenue", F.sum("net_revenue").over(everything)),
        }
    )
    return g.select(
        "customer_type", "customers_count", "customers_share_pct", "net_revenue",
        "revenue_share_pct", "avg_customer_aov",
    ).orderBy(F.col("customers_count").desc_nulls_first())


def cohort_retention(customer_orders: DataFrame) -> DataFrame:
    """Monthly cohort retention computed straight from the orders."""
    return marts.fct_cohort_retention(marts.cohort_activity(customer_orders))
