"""Datasets behind the five dashboard pages.

Each page is a small DataFrame built from the marts: the executive
scorecard, category shares, seasonality, customer KPIs and segments, the
retention matrix and curve, and a calendar of daily sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import (
    count_if,
    money_sum,
    pct,
    ratio,
    sum_if,
)
from emporium.operators import metrics
from emporium.operators.marts import delivered

RETENTION_HORIZON = 12  # months after the cohort month shown in the matrix and curve

CUSTOMER_KPIS = [
    "total_customers", "repeat_customers", "repeat_customer_share_pct",
    "repeat_revenue_share_pct", "avg_revenue_per_customer", "avg_orders_per_customer",
]

SEGMENT_ATTRIBUTES = ("customer_segment", "customer_age_group", "customer_state")


def executive_scorecard(fct_orders_df: DataFrame, fct_order_items_df: DataFrame) -> DataFrame:
    """Headline revenue, orders, AOV and cancellation from the order fact, profit and margin from the item fact.

    Both sides are single-row global aggregates. They are stacked and
    collapsed into one row (each column is set in exactly one of the two),
    so both are computed side by side in one job.
    """
    overview = metrics.executive_overview(fct_orders_df).select(
        "net_revenue", "delivered_orders", "aov", "cancellation_rate_pct"
    )
    items = delivered(fct_order_items_df).agg(
        money_sum("gross_profit").alias("gross_profit"),
        money_sum("net_item_revenue").alias("item_net_revenue"),
    )
    items = items.select("gross_profit", pct("gross_profit", "item_net_revenue").alias("gross_margin_pct"))
    stacked = overview.unionByName(items, allowMissingColumns=True)
    cols = ["net_revenue", "delivered_orders", "aov", "gross_profit", "gross_margin_pct", "cancellation_rate_pct"]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def category_revenue_share(fct_order_items_df: DataFrame) -> DataFrame:
    """Category measures with each category's share of all revenue and its revenue and margin ranks."""
    return share_of_categories(metrics.item_measures(delivered(fct_order_items_df), "product_category_name"))


def share_of_categories(cats: DataFrame) -> DataFrame:
    """Shares and ranks from the item measures per category.

    The windows span the aggregated category rows only (one per category).
    """
    everything = Window.partitionBy()
    out = cats.withColumns(
        {
            "revenue_share_pct": pct("net_revenue", F.sum("net_revenue").over(everything)),
            "revenue_rank": F.rank().over(everything.orderBy(F.col("net_revenue").desc_nulls_first())).cast("int"),
            "margin_rank": F.rank().over(everything.orderBy(F.col("gross_margin_pct").desc_nulls_first())).cast("int"),
        }
    )
    return out.select("product_category_name", *metrics.ITEM_MEASURES, "revenue_share_pct", "revenue_rank", "margin_rank")


def revenue_seasonality(fct_order_items_df: DataFrame) -> DataFrame:
    """Delivered revenue per calendar month of the year and category, all years pooled."""
    g = (
        delivered(fct_order_items_df)
        .withColumn("month_number", F.month("purchase_date"))
        .groupBy("month_number", "product_category_name")
        .agg(money_sum("net_item_revenue").alias("net_revenue"))
    )
    total = F.sum("net_revenue").over(Window.partitionBy("month_number")).cast("decimal(38,2)")
    g = g.withColumn("month_total_revenue", total)
    return g.select(
        "month_number", "product_category_name", "net_revenue", "month_total_revenue",
        pct("net_revenue", "month_total_revenue").alias("category_revenue_share_pct"),
    )


def customer_kpi_measures(customer_value_df: DataFrame, *keys: str) -> DataFrame:
    """Customer totals, repeat shares and per-customer averages per group."""
    repeat = F.col("is_repeat_customer") == 1
    aggs = [
        F.count(F.lit(1)).alias("total_customers"),
        count_if(repeat).alias("repeat_customers"),
        sum_if(repeat, "net_revenue").alias("repeat_revenue"),
        money_sum("net_revenue").alias("revenue"),
        F.sum("orders_count").alias("orders"),
    ]
    g = customer_value_df.groupBy(*keys).agg(*aggs) if keys else customer_value_df.agg(*aggs)
    return g.select(
        *keys,
        "total_customers",
        "repeat_customers",
        pct("repeat_customers", "total_customers").alias("repeat_customer_share_pct"),
        pct("repeat_revenue", "revenue").alias("repeat_revenue_share_pct"),
        ratio("revenue", "total_customers").alias("avg_revenue_per_customer"),
        ratio("orders", "total_customers").alias("avg_orders_per_customer"),
    )


def customer_kpis(fct_customer_value_df: DataFrame) -> DataFrame:
    """One row of customer totals, repeat shares and averages."""
    return customer_kpi_measures(fct_customer_value_df)


def customer_segments(fct_customer_value_df: DataFrame, attributes=SEGMENT_ATTRIBUTES) -> DataFrame:
    """Customer KPIs per value of each attribute (segment, age group, state).

    The person rows are expanded once per attribute and aggregated in a
    single pass, rather than scanning the customer mart three times.
    """
    pairs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("segment_value")) for a in attributes]
    )
    rows = fct_customer_value_df.select(
        F.inline(pairs), "is_repeat_customer", "net_revenue", "orders_count"
    )
    return customer_kpi_measures(rows, "attribute", "segment_value")


def retention_matrix(fct_cohort_retention_df: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """One row per cohort: its size and the retention rate at offsets 0 to ``horizon``."""
    k = F.col("month_number")
    cells = [F.max(F.when(k == i, F.col("retention_rate_pct"))).alias(f"m{i}") for i in range(horizon + 1)]
    return (
        fct_cohort_retention_df.groupBy("cohort_month")
        .agg(F.max("cohort_size").alias("cohort_size"), *cells)
        .orderBy("cohort_month")
    )


def retention_curve(fct_cohort_retention_df: DataFrame, horizon: int = RETENTION_HORIZON) -> DataFrame:
    """Pooled retention at offsets 1 to ``horizon`` over the cohorts that have reached each offset.

    The latest active month is the latest cohort month plus offset. A cohort
    is eligible at offset K when cohort month plus K months is not after it;
    an eligible cohort without activity at K adds its size but no actives.
    All windows and joins here run over cohort-level rows.
    """
    r = fct_cohort_retention_df
    last_month = F.max(F.add_months("cohort_month", F.col("month_number"))).over(Window.partitionBy())
    cohorts = (
        r.withColumn("last_month", last_month)
        .where(F.col("month_number") == 0)
        .select("cohort_month", "cohort_size", "last_month")
    )
    offsets = cohorts.select(
        "cohort_month", "cohort_size", "last_month",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("month_number"),
    ).where(F.add_months("cohort_month", F.col("month_number")) <= F.col("last_month"))
    active = r.select("cohort_month", "month_number", "active_customers")
    joined = offsets.join(active, ["cohort_month", "month_number"], "left")
    g = joined.groupBy("month_number").agg(
        F.coalesce(F.sum("active_customers"), F.lit(0)).cast("bigint").alias("active_customers"),
        F.sum("cohort_size").cast("bigint").alias("eligible_customers"),
    )
    return g.select(
        "month_number", "active_customers", "eligible_customers",
        pct("active_customers", "eligible_customers").alias("retention_rate_pct"),
    ).orderBy("month_number")


def calendar_sales(
    dim_date_df: DataFrame,
    fct_orders_df: DataFrame,
    fct_order_items_df: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Daily delivered orders, revenue and gross profit over a date range, empty days included.

    Both facts are reduced to one row per day before they meet the calendar;
    the range filter is applied to each fact as well, so it reaches the scans.
    """

    def in_range(df: DataFrame, c: str) -> DataFrame:
        if start is not None:
            df = df.where(F.col(c) >= F.lit(start).cast("date"))
        if end is not None:
            df = df.where(F.col(c) <= F.lit(end).cast("date"))
        return df

    days = in_range(dim_date_df.select("date_day"), "date_day")
    orders = in_range(delivered(fct_orders_df), "purchase_date").groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        money_sum("net_item_revenue").alias("net_revenue"),
    )
    items = in_range(delivered(fct_order_items_df), "purchase_date").groupBy("purchase_date").agg(
        money_sum("gross_profit").alias("gross_profit")
    )
    out = (
        days.join(orders.withColumnRenamed("purchase_date", "date_day"), "date_day", "left")
        .join(items.withColumnRenamed("purchase_date", "date_day"), "date_day", "left")
    )
    return out.select(
        "date_day",
        F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("bigint").alias("delivered_orders"),
        "net_revenue",
        "gross_profit",
    ).orderBy("date_day")
