"""Batch jobs that load, store and refresh the warehouse layers.

Each job replaces what it stores, so running it again, or again after a
stop at any point, ends with the same stored tables as one clean run. The
full chain reads the stored marts back before computing metrics, which
cuts the lineage: a lost executor late in the chain recomputes from the
stored marts, not from the raw exports.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import dashboard, marts, metrics, quality
from emporium.plans.warehouse import MART_RELATIONS, STAGING_RELATIONS, Warehouse
from emporium.sources.raw import RawTables, check_parts, table_path
from emporium.sources.schemas import LAYOUT_KEYS, RAW_SCHEMAS, RAW_TABLES
from emporium.sources.store import (
    export_table,
    read_table,
    replace_bucketed_table,
    replace_partitions,
    replace_table,
    replace_tables,
    row_count,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


class StoredMarts(Warehouse):
    """A warehouse whose five marts are read from a ``mart_build`` output folder."""

    def __init__(self, spark: SparkSession, marts_dir: str, raw: RawTables | None = None):
        super().__init__(raw)
        self.spark = spark
        self.marts_dir = marts_dir

    def _stored(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.marts_dir}/{name}")

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._stored("fct_orders")

    @cached_property
    def customer_orders(self) -> DataFrame:
        return self.fct_orders

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._stored("fct_order_items")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored("dim_date")

    @cached_property
    def fct_customer_value(self) -> DataFrame:
        return self._stored("fct_customer_value")

    @cached_property
    def fct_cohort_retention(self) -> DataFrame:
        return self._stored("fct_cohort_retention")


# --- result sets computed from the marts -------------------------------------

METRIC_SETS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "executive_overview": lambda wh: metrics.executive_overview(wh.fct_orders),
    "monthly_sales": lambda wh: metrics.monthly_sales(wh.fct_orders),
    "category_performance": lambda wh: metrics.category_performance(wh.fct_order_items),
    "monthly_category_performance": lambda wh: metrics.monthly_category_performance(wh.fct_order_items),
    "customer_value": lambda wh: metrics.customer_value_from_marts(wh.fct_customer_value, wh.fct_orders),
    "cohort_retention": lambda wh: metrics.cohort_retention(wh.customer_orders),
}

# Metrics that follow from another one as stored, so that the facts are not grouped again.
FOLLOWING_METRICS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "monthly_category_share": ("monthly_category_performance", metrics.share_of_month),
    "repeat_customer_contribution": ("customer_value", metrics.repeat_customer_contribution),
}

DASHBOARD_SETS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "executive_scorecard": lambda wh: dashboard.executive_scorecard(wh.fct_orders, wh.fct_order_items),
    "category_revenue_share": lambda wh: dashboard.category_revenue_share(wh.fct_order_items),
    "revenue_seasonality": lambda wh: dashboard.revenue_seasonality(wh.fct_order_items),
    "customer_kpis": lambda wh: dashboard.customer_kpis(wh.fct_customer_value),
    **{
        f"customer_segments_by_{attr}": (
            lambda wh, attr=attr: dashboard.customer_segments(wh.fct_customer_value, (attr,))
        )
        for attr in dashboard.SEGMENT_ATTRIBUTES
    },
    "retention_matrix": lambda wh: dashboard.retention_matrix(wh.fct_cohort_retention),
    "retention_curve": lambda wh: dashboard.retention_curve(wh.fct_cohort_retention),
    "calendar_sales": lambda wh: dashboard.calendar_sales(wh.dim_date, wh.fct_orders, wh.fct_order_items),
}


def _store_sets(frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    stored = replace_tables({f"{folder}/{name}": df for name, df in frames.items()})
    return {name: stored[f"{folder}/{name}"] for name in frames}


def _set_counts(stored: dict[str, DataFrame], label: str) -> DataFrame:
    return _union([row_count(df, **{label: name}).withColumnRenamed("rows", "row_count") for name, df in stored.items()])


# --- raw layer ----------------------------------------------------------------


def raw_file_load(spark: SparkSession, data_dir: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the eight exports with their declared schemas and write each typed table under ``target``.

    A file or part whose columns or types do not fit fails the load before anything is
    written. Rows are kept exactly as read. Returns one row per table with the rows loaded.
    """
    if fmt == "parquet":
        with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
            list(pool.map(lambda name: check_parts(spark, table_path(data_dir, name), name), RAW_TABLES))
    raw = RawTables.read(spark, data_dir, fmt)
    stored = replace_tables({f"{target}/{name}": df for name, df in raw.items()})
    return _union(
        [
            row_count(stored[f"{target}/{name}"], table_name=name).withColumnRenamed("rows", "rows_loaded")
            for name in RAW_TABLES
        ]
    )


def raw_table_refresh(raw: RawTables, target: str) -> DataFrame:
    """Store each raw table as ``raw_<table>`` under ``target``, replacing earlier contents.

    Returns rows and columns read back from each stored table.
    """
    stored = replace_tables({f"{target}/raw_{name}": df for name, df in raw.items()})
    counts = []
    for name in RAW_TABLES:
        table = stored[f"{target}/raw_{name}"]
        counts.append(
            row_count(table, table_name=name)
            .withColumnRenamed("rows", "rows_stored")
            .withColumn("columns_stored", F.lit(len(table.columns)))
        )
    return _union(counts)


def stored_raw_tables(spark: SparkSession, target: str) -> RawTables:
    """The raw tables written by ``raw_table_refresh``."""
    return RawTables(**{n: read_table(spark, f"{target}/raw_{n}") for n in RAW_TABLES})


def keyed_layout(raw: RawTables, target: str, buckets: int | None = None) -> DataFrame:
    """Store every raw table bucketed by its join key as catalog table ``keyed_<table>``.

    The four order-keyed tables share one bucket count on ``order_id``, so
    rolling them up or joining them on it needs no exchange.
    """
    first = next(iter(raw.items()))[1]
    spark = first.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = []
    for name, df in raw.items():
        key = LAYOUT_KEYS[name]
        stored = replace_bucketed_table(df, f"keyed_{name}", f"{target}/keyed_{name}", key, n)
        counts.append(
            row_count(stored, table_name=name, layout_key=key).withColumnRenamed("rows", "rows_stored")
        )
    return _union(counts)


# --- views and marts ------------------------------------------------------------


def layered_views(wh: Warehouse) -> DataFrame:
    """Register the staging and mart relations as session views for SQL users.

    Registering again replaces the earlier definitions. Returns each view's
    row count, queried through its name.
    """
    names = STAGING_RELATIONS + MART_RELATIONS
    for name in names:
        wh.relation(name).createOrReplaceTempView(name)
    spark = wh.raw.shop_orders.sparkSession
    return _union(
        [row_count(spark.table(n), view_name=n).withColumnRenamed("rows", "row_count") for n in names]
    )


def mart_build(wh: Warehouse, target: str) -> DataFrame:
    """Store the five marts under ``target``, replacing earlier versions.

    The two facts and the calendar are written first; the customer-value and
    cohort marts are then derived from the stored order fact, so its joins
    run once and the later marts start from a cut lineage.
    """
    first = {name: wh.relation(name) for name in ("fct_orders", "fct_order_items", "dim_date")}
    replace_tables({f"{target}/{name}": df for name, df in first.items()})
    orders = read_table(read_table_session(wh), f"{target}/fct_orders")
    second = {
        "fct_customer_value": marts.fct_customer_value(orders),
        "fct_cohort_retention": marts.fct_cohort_retention(marts.cohort_activity(orders)),
    }
    replace_tables({f"{target}/{name}": df for name, df in second.items()})
    likes = {**first, **second}
    return _union(
        [
            row_count(read_table(read_table_session(wh), f"{target}/{name}", likes[name]), mart_name=name)
            .withColumnRenamed("rows", "row_count")
            for name in MART_RELATIONS
        ]
    )


def stored_marts(wh: Warehouse, target: str) -> StoredMarts:
    """Store the marts under ``target`` and read them back, so that result sets share one computation of each."""
    mart_build(wh, target)
    return StoredMarts(read_table_session(wh), target, wh.raw)


def read_table_session(wh: Warehouse) -> SparkSession:
    return wh.raw.shop_orders.sparkSession


def metrics_refresh(wh: Warehouse, target: str) -> DataFrame:
    """Store the eight metric result sets under ``target``."""
    stored = _store_sets({name: build(wh) for name, build in METRIC_SETS.items()}, target)
    following = _store_sets({name: build(stored[source]) for name, (source, build) in FOLLOWING_METRICS.items()}, target)
    return _set_counts(stored | following, "metric_name")


def dashboard_refresh(wh: Warehouse, target: str, categories: DataFrame | None = None) -> DataFrame:
    """Store the ten dashboard datasets under ``target``.

    ``categories`` is the stored ``category_performance`` metric, when there is one: category shares then follow from it.
    """
    frames = {name: build(wh) for name, build in DASHBOARD_SETS.items()}
    if categories is not None:
        frames["category_revenue_share"] = dashboard.share_of_categories(categories)
    return _set_counts(_store_sets(frames, target), "dataset_name")


def mart_export(wh: Warehouse, target: str) -> DataFrame:
    """Write the five marts for a BI consumer; the two facts split into one folder per purchase month.

    Rows are dealt out by month before the write, large months to several tasks, so a
    month has few files. Customer value and retention are derived from the exported order fact.
    Returns one row per mart and written month with the rows read back.
    """
    spark = read_table_session(wh)
    out = []
    for name in ("fct_orders", "fct_order_items"):
        df = wh.relation(name)
        path = f"{target}/{name}"
        back = export_table(df.hint("rebalance", F.col("purchase_month")), path, ("purchase_month",))
        out.append(
            back.groupBy("purchase_month")
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("mart_name"), "purchase_month", "rows_written")
        )
    orders = read_table(spark, f"{target}/fct_orders", wh.fct_orders)
    others = {
        "dim_date": wh.dim_date,
        "fct_customer_value": marts.fct_customer_value(orders),
        "fct_cohort_retention": marts.fct_cohort_retention(marts.cohort_activity(orders)),
    }
    for name, df in others.items():
        written = row_count(export_table(df, f"{target}/{name}"))
        out.append(written.select(F.lit(name).alias("mart_name"), F.lit(None).cast("date").alias("purchase_month"), F.col("rows").alias("rows_written")))
    return _union(out)


# --- quality ---------------------------------------------------------------------


def data_quality_job(raw: RawTables, target: str) -> DataFrame:
    """Store the 40-check report, the status distribution and the date range; return the stored report."""
    stored = replace_tables(
        {
            f"{target}/dq_status_distribution": quality.dq_status_distribution(raw),
            f"{target}/dq_date_range": quality.dq_date_range(raw),
            f"{target}/data_quality_report": quality.data_quality_report(raw),
        }
    )
    return stored[f"{target}/data_quality_report"]


def failing_rows_job(raw: RawTables, target: str) -> DataFrame:
    """Store one row per failed money or date-order check; the raw tables are only read."""
    return replace_table(quality.dq_failing_rows(raw), f"{target}/dq_failing_rows")


# --- the whole chain ----------------------------------------------------------------


def full_refresh(spark: SparkSession, data_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Raw files to stored raw tables, quality report, marts, metrics and dashboard tables, one after the other.

    Quality results are reported, never used to filter. Every step replaces
    its output and reads what the step before stored, so a rerun or a restart after a
    stop at any step ends with the same stored tables. Returns the stored executive overview.
    """
    raw_file_load(spark, data_dir, f"{root}/files", fmt)
    raw_table_refresh(RawTables(**{n: read_table(spark, f"{root}/files/{n}") for n in RAW_TABLES}), f"{root}/raw")
    raw = stored_raw_tables(spark, f"{root}/raw")
    data_quality_job(raw, f"{root}/quality")
    wh = stored_marts(Warehouse(raw), f"{root}/marts")
    metrics_refresh(wh, f"{root}/metrics")
    dashboard_refresh(wh, f"{root}/dashboard", read_table(spark, f"{root}/metrics/category_performance"))
    return read_table(spark, f"{root}/metrics/executive_overview")


# --- incremental monthly sales ------------------------------------------------------


def _loads_path(root: str, name: str) -> str:
    return f"{root}/raw_loads/{name}"


def stored_loads(spark: SparkSession, root: str) -> RawTables:
    """The raw rows of every load stored under ``root``."""
    return RawTables(
        **{n: spark.read.schema(RAW_SCHEMAS[n]).parquet(_loads_path(root, n)).select(*RAW_SCHEMAS[n].names) for n in RAW_TABLES}
    )


def store_load(batch: RawTables, root: str, batch_id: str) -> None:
    """Add the rows of a batch to the raw loads under ``root``; storing it again replaces them."""
    for name, df in batch.items():
        replace_partitions(df.withColumn("load_id", F.lit(f"batch-{batch_id}")), _loads_path(root, name), ("load_id",))


def affected_months(all_raw: RawTables, batch: RawTables) -> DataFrame:
    """Purchase months whose monthly sales can change when ``batch`` is added.

    A month changes when it gains an order row, or when an order of that
    month gains an item or a review, or when its customer gains a record
    (a repeated record repeats the order). Payments never change monthly
    sales. The result has at most one row per calendar month.
    """
    touched = _union(
        [
            batch.shop_orders.select("order_id"),
            batch.order_items.select("order_id"),
            batch.order_reviews.select("order_id"),
            all_raw.shop_orders.join(batch.customers.select("customer_id").distinct(), "customer_id", "left_semi")
            .select("order_id"),
        ]
    ).distinct()
    months = all_raw.shop_orders.join(touched, "order_id", "left_semi").select(
        F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("purchase_month")
    )
    return months.distinct()


def start_monthly_sales(first: RawTables, root: str) -> DataFrame:
    """Begin a store of monthly sales under ``root`` with a first load, replacing any earlier store there.

    The raw rows are kept for later batches, and sales are written in one folder per
    month. Returns the stored sales.
    """
    for name, df in first.items():
        export_table(df.withColumn("load_id", F.lit("first")), _loads_path(root, name), ("load_id",))
    spark = first.shop_orders.sparkSession
    sales = metrics.monthly_sales(Warehouse(stored_loads(spark, root)).fct_orders)
    export_table(sales, f"{root}/monthly_sales", ("purchase_month",))
    return stored_monthly_sales(spark, root)


def apply_batch(batch: RawTables, root: str, batch_id: str) -> DataFrame:
    """Add a batch of raw rows to the store under ``root`` and bring its monthly sales up to date.

    Only the months whose result can change are recomputed, over all loads, and rewritten
    in place (dynamic partition overwrite); every other month's files stay as they are.
    Applying a batch again under its id, or after a stop, gives the same rows. An id
    always stands for the same rows. Returns the stored sales.
    """
    spark = batch.shop_orders.sparkSession
    store_load(batch, root, batch_id)
    everything = stored_loads(spark, root)
    months = affected_months(everything, batch)
    # Restrict every order-keyed input to the affected months before joining.
    orders = everything.shop_orders.join(
        F.broadcast(months),
        F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").eqNullSafe(months["purchase_month"]),
        "left_semi",
    )
    ids = orders.select("order_id").distinct()
    scoped = everything.replace(
        shop_orders=orders,
        order_items=everything.order_items.join(ids, "order_id", "left_semi"),
        order_payments=everything.order_payments.join(ids, "order_id", "left_semi"),
        order_reviews=everything.order_reviews.join(ids, "order_id", "left_semi"),
    )
    replace_partitions(metrics.monthly_sales(Warehouse(scoped).fct_orders), f"{root}/monthly_sales", ("purchase_month",))
    return stored_monthly_sales(spark, root)


def stored_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales as stored under ``root``, by month."""
    like = metrics.monthly_sales(Warehouse(stored_loads(spark, root)).fct_orders)
    return read_table(spark, f"{root}/monthly_sales", like).orderBy(F.col("purchase_month").asc_nulls_last())
