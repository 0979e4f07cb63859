"""Structured Streaming jobs over arriving raw rows.

Each job reads a raw table as a file stream with its declared schema,
keeps running aggregates in Spark's state store (checkpointed under a
shared folder), and writes every micro-batch's changes to a stored table
with ``foreachBatch``. Sink writes are keyed by the batch id or by the
result key and replace what they target, so a micro-batch replayed after a
restart overwrites its own earlier output instead of adding to it; the
file source's log of processed files keeps a restart from reading a file
twice. No row is dropped for lateness: none of the aggregates uses a
watermark, because their state is the answer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import MONEY_SUM, count_if
from emporium.operators import quality, staging
from emporium.sources.schemas import RAW_SCHEMAS
from emporium.sources.store import read_table, replace_partitions

# Stored results are read with these schemas, so a stream without rows gives an empty result.
ORDER_STATUS_SCHEMA = (
    "order_id string, rows_seen bigint, is_delivered int, is_canceled int, "
    "first_purchase_timestamp timestamp_ntz, delivered_customer_date timestamp_ntz"
)
# The order-status table is merged into a snapshot after this many micro-batches.
MERGE_EVERY = 16
MONTHLY_SALES_SCHEMA = f"items_sold bigint, net_revenue {MONEY_SUM}, purchase_month date"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw table's Parquet parts, with the declared schema.

    ``path`` is the folder new parts arrive in. A single local file is
    streamed through its folder, limited to that file name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    """Start a query that processes what is available, then stops; returns the finished query."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# --- per-order state ------------------------------------------------------------


def order_status_state(orders: DataFrame) -> DataFrame:
    """Running per-order state: rows seen, delivered/canceled seen, first purchase, last delivery.

    Every part is order-independent (count, max, min), so the state does not
    depend on arrival order or batching.
    """
    return orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.max(F.when(F.col("order_status") == "delivered", 1).otherwise(0)).alias("is_delivered"),
        F.max(F.when(F.col("order_status") == "canceled", 1).otherwise(0)).alias("is_canceled"),
        F.min("order_purchase_timestamp").alias("first_purchase_timestamp"),
        F.max("order_delivered_customer_date").alias("delivered_customer_date"),
    )


def current_order_status(spark: SparkSession, updates_path: str) -> DataFrame:
    """The latest state of every order (its last batch wins)."""
    return _latest_updates(spark, updates_path).drop("batch_id")


def _latest_updates(spark: SparkSession, updates_path: str) -> DataFrame:
    log = spark.read.schema(f"{ORDER_STATUS_SCHEMA}, batch_id bigint").parquet(updates_path).drop("part")
    state = F.struct(*[c for c in log.columns if c != "order_id"])
    return log.groupBy("order_id").agg(F.max_by(state, "batch_id").alias("s")).select("order_id", "s.*")


def run_order_status(
    spark: SparkSession, source: str, root: str, available_now: bool = True, merge_every: int = MERGE_EVERY
):
    """Stream ``shop_orders`` parts from ``source`` and keep the per-order state table under ``root``.

    Each micro-batch writes its updated orders to a part of their own. After ``merge_every``
    batches, the latest state of all orders goes into one of two snapshot parts in turn. By
    then the parts of the batches before are free for later ones, so the table does not
    grow with the number of batches. A replayed batch overwrites what it wrote before.
    """
    updates_path = f"{root}/order_status_updates"

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = F.lit(f"updates-{batch_id % (2 * merge_every)}")
        replace_partitions(batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "part": part}), updates_path, ("part",))
        group, place = divmod(batch_id, merge_every)
        if place == merge_every - 1:
            merged = _latest_updates(batch.sparkSession, updates_path)
            replace_partitions(merged.withColumn("part", F.lit(f"snapshot-{group % 2}")), updates_path, ("part",))

    state = order_status_state(read_stream(spark, source, "shop_orders"))
    return _run(state.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint_order_status", available_now)


# --- monthly sales ----------------------------------------------------------------


def monthly_item_sales(items: DataFrame, delivered_orders: DataFrame) -> DataFrame:
    """Running delivered item count and net revenue per purchase month.

    Each streamed item meets every delivered order row with its id (a
    stream-static join); unmatched items are ignored.
    """
    priced = staging.stg_order_items(items).select("order_id", "net_item_revenue")
    joined = priced.join(delivered_orders, "order_id")
    return joined.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("net_item_revenue").cast(MONEY_SUM).alias("net_revenue"),
    )


def run_monthly_sales(spark: SparkSession, source: str, orders: DataFrame, root: str, available_now: bool = True):
    """Stream ``order_items`` parts from ``source`` against the static orders; store sales per month.

    The stored result is partitioned by month and each micro-batch rewrites
    just the months it updated.
    """
    result_path = f"{root}/monthly_sales"
    delivered_orders = (
        staging.stg_orders(orders).where(F.col("order_status") == "delivered").select("order_id", "purchase_month")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch, result_path, ("purchase_month",))

    agg = monthly_item_sales(read_stream(spark, source, "order_items"), delivered_orders)
    return _run(agg.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint_monthly_sales", available_now)


def stored_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    back = spark.read.schema(MONTHLY_SALES_SCHEMA).parquet(f"{root}/monthly_sales")
    return back.select("purchase_month", "items_sold", "net_revenue").orderBy(F.col("purchase_month").asc_nulls_last())


# --- item money checks ----------------------------------------------------------


def item_quality_counts(items: DataFrame) -> DataFrame:
    """Running counts of the six item money checks plus the row count (one row)."""
    return items.agg(
        *[count_if(cond).alias(name) for name, cond in quality.money_conditions()["order_items"]],
        F.count(F.lit(1)).alias("order_items_rows"),
    )


def run_item_quality(spark: SparkSession, source: str, root: str, available_now: bool = True):
    """Stream ``order_items`` parts from ``source`` and store the running check counts."""
    result_path = f"{root}/item_quality"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = quality.unpivot_counts(batch)
        replace_partitions(rows, result_path, ("check_name",))

    counts = item_quality_counts(read_stream(spark, source, "order_items"))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(sink), f"{root}/checkpoint_item_quality", available_now)


def stored_item_quality(spark: SparkSession, root: str) -> DataFrame:
    back = read_table(spark, f"{root}/item_quality")
    return back.select("check_name", F.col("value").cast("bigint"))
