"""Approximate answers from mergeable sketches.

Each sketch is built per partition and merged, so the work is one pass and
the state per group has a fixed size however large the data is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.marts import delivered

# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy hitters: report products whose estimated share is at least this.
HEAVY_SHARE = 0.005
# The frequent-items sketch tracks this many items for each one that can be reported.
TRACKED_PER_ITEM = 50


def approx_distinct_customers_by_month(fct_orders_df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct persons with a delivered order per month."""
    rows = delivered(fct_orders_df).where(
        F.col("customer_unique_id").isNotNull() & F.col("purchase_month").isNotNull()
    )
    return rows.groupBy("purchase_month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("approx_customers")
    )


def approx_order_value_percentiles(fct_orders_df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered order revenue per month."""
    rows = delivered(fct_orders_df).where(
        F.col("purchase_month").isNotNull() & F.col("net_item_revenue").isNotNull()
    )
    q = F.percentile_approx("net_item_revenue", [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select(
        "purchase_month",
        "orders",
        *[F.col("_q")[i].cast("decimal(38,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(fct_order_items_df: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products each holding at least ``share`` of delivered item rows, with estimated counts.

    A frequent-items sketch tracks the heaviest products in fixed memory;
    its count error is a small fraction of ``share``. At most 1 / share products can hold
    that share; twice as many are read from the sketch, as estimates may be too high.
    Spark's sketch tracks up to a million items, enough for shares from 0.0001.
    """
    k = math.ceil(2 / share)
    rows = delivered(fct_order_items_df).where(F.col("product_id").isNotNull())
    top = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(product_id, {k}, {TRACKED_PER_ITEM * k})").alias("top"),
    )
    items = top.select("n", F.inline("top"))
    items = items.toDF("n", "product_id", "est_items")
    return items.where(F.col("est_items") >= F.col("n") * F.lit(share)).select(
        "product_id", F.col("est_items").cast("bigint").alias("est_items")
    )
