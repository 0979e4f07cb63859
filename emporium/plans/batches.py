"""A store of raw tables and marts that takes new batches of raw rows.

Raw rows are kept by load. Both facts are stored by purchase month, and a batch rewrites only
the months that it can change. Rows without a month are stored apart, as they can also become
fewer: an item waits there until its order arrives. The calendar, customer values and retention
follow from the stored tables. A batch is entered in the ledger when all of this is done.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import month_start
from emporium.operators import marts
from emporium.plans.refresh import stored_loads, store_load
from emporium.plans.warehouse import Warehouse
from emporium.sources.raw import RawTables
from emporium.sources.store import CODEC, export_table, read_table, replace_partitions, replace_table

FACTS = ("fct_orders", "fct_order_items")
ORDER_KEYED = ("shop_orders", "order_items", "order_payments", "order_reviews")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def stored_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the five marts as stored under ``root``."""
    if name not in FACTS:
        return read_table(spark, f"{root}/marts/{name}")
    undated = read_table(spark, f"{root}/marts/{name}_undated")
    dated = spark.read.schema(undated.schema).parquet(f"{root}/marts/{name}").where("purchase_month IS NOT NULL")
    return dated.select(undated.columns).unionByName(undated)


def _store_followers(spark: SparkSession, root: str) -> None:
    """Store the calendar, customer values and retention as they follow from the stored rows."""
    replace_table(Warehouse(stored_loads(spark, root)).dim_date, f"{root}/marts/dim_date")
    orders = stored_mart(spark, root, "fct_orders")
    replace_table(marts.fct_customer_value(orders), f"{root}/marts/fct_customer_value")
    replace_table(marts.fct_cohort_retention(marts.cohort_activity(orders)), f"{root}/marts/fct_cohort_retention")


def _store_undated(everything: RawTables, root: str) -> None:
    """Store the rows of both facts that have no purchase month.

    They belong to order rows without a time and to items without an order. These are found first,
    from the keys alone, and stored: they are few as a rule, and Spark then picks their rows
    out of the large tables without shuffling these.
    """
    timeless = replace_table(everything.shop_orders.where("order_purchase_timestamp IS NULL"), f"{root}/undated_orders")
    unknown = everything.order_items.select("order_id").distinct().join(everything.shop_orders.select("order_id"), "order_id", "left_anti")
    ids = replace_table(timeless.select("order_id").unionByName(unknown).distinct(), f"{root}/undated_ids")

    def of(table: str, chosen: DataFrame, key: str = "order_id") -> DataFrame:
        df, keys = getattr(everything, table), chosen.select(F.col(key).alias("chosen"))
        return df.join(keys, df[key].eqNullSafe(keys["chosen"]), "left_semi")

    around = {t: of(t, timeless) for t in ORDER_KEYED[1:]}
    orders = Warehouse(everything.replace(shop_orders=timeless, customers=of("customers", timeless, "customer_id"), **around))
    replace_table(orders.fct_orders, f"{root}/marts/fct_orders_undated")
    items = Warehouse(everything.replace(shop_orders=timeless, order_items=of("order_items", ids)))
    replace_table(items.fct_order_items, f"{root}/marts/fct_order_items_undated")


def start_store(first: RawTables, root: str) -> None:
    """Begin a store under ``root`` with a first load, replacing any earlier store there."""
    spark = first.shop_orders.sparkSession
    for name, df in first.items():
        export_table(df.withColumn("load_id", F.lit("first")), f"{root}/raw_loads/{name}", ("load_id",), CODEC)
    replace_table(spark.createDataFrame([], "batch string"), f"{root}/ledger")
    wh = Warehouse(stored_loads(spark, root))
    for name in FACTS:
        stored = export_table(wh.relation(name), f"{root}/marts/{name}", ("purchase_month",), CODEC)
        # Copied from the one folder without a month, which is not read again.
        replace_table(stored.where("purchase_month IS NULL"), f"{root}/marts/{name}_undated")
    _store_followers(spark, root)


def touched_orders(everything: RawTables, batch: RawTables) -> DataFrame:
    """Ids of all orders with a row in either fact that a batch adds or changes."""
    new = [getattr(batch, name).select("order_id") for name in ORDER_KEYED]
    of = lambda table, key, changed: table.join(changed.select(key).distinct(), key, "left_semi").select("order_id")
    known = [
        of(everything.shop_orders, "customer_id", batch.customers), of(everything.order_items, "product_id", batch.products),
        of(everything.order_items, "seller_id", batch.sellers),
    ]
    return _union(new + known).distinct()


def apply_batch(batch: RawTables, root: str, name: str) -> None:
    """Add a batch of raw rows to the store under ``root`` and bring its five marts up to date.

    ``name`` tells batches apart: one that is in the ledger changes nothing. After a stop
    part-way, applying the batch again replaces what it had written.
    """
    spark = batch.shop_orders.sparkSession
    ledger = read_table(spark, f"{root}/ledger")
    if not ledger.where(F.col("batch") == name).isEmpty():
        return
    store_load(batch, root, name)
    everything = stored_loads(spark, root)
    # The touched orders are read several times.
    touched = replace_table(touched_orders(everything, batch), f"{root}/touched")
    month = month_start("order_purchase_timestamp")
    # One row per calendar month at most, read for both facts.
    months = everything.shop_orders.join(touched, "order_id", "left_semi").select(month.alias("month")).where("month IS NOT NULL").distinct()
    months = replace_table(months, f"{root}/touched_months")
    orders = everything.shop_orders.join(F.broadcast(months), month == months["month"], "left_semi")

    # The facts join on the order, which leaves out what belongs to other months.
    dated = Warehouse(everything.replace(shop_orders=orders))
    for fact in FACTS:
        replace_partitions(dated.relation(fact).where("purchase_month IS NOT NULL"), f"{root}/marts/{fact}", ("purchase_month",))
    _store_undated(everything, root)
    _store_followers(spark, root)
    replace_table(ledger.unionByName(spark.createDataFrame([(name,)], "batch string")), f"{root}/ledger")
