"""Streaming jobs: restart from a checkpoint without double counting, any arrival order."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shop_tables import data_dir, sorted_rows
from emporium.operators import quality
from emporium.sources.raw import RawTables
from emporium.streaming import jobs


@pytest.fixture(scope="module")
def odd_raw(spark):
    return RawTables.read(spark, data_dir("odd"))


def parts(df, n_parts, order_by=None):
    """Split ``df`` into ``n_parts`` single-file Parquet parts (by a hash of the whole row)."""
    staging = tempfile.mkdtemp(prefix="emporium-parts-")
    files = []
    for k in range(n_parts):
        piece = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(n_parts)) == k)
        if order_by is not None:
            piece = piece.orderBy(order_by)
        out = f"{staging}/p{k}"
        piece.coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/*.parquet")[0])
    return files


def arrive(files, folder):
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(folder, f"part-{i:03d}-{os.path.basename(f)}"))


def test_item_quality_survives_restart(spark, odd_raw):
    items = odd_raw.order_items
    files = parts(items, 4)
    source, root = tempfile.mkdtemp(prefix="emporium-src-"), tempfile.mkdtemp(prefix="emporium-run-")
    arrive(files[:2], source)
    jobs.run_item_quality(spark, source, root)
    arrive(files[2:], source)
    jobs.run_item_quality(spark, source, root)
    jobs.run_item_quality(spark, source, root)  # nothing new: counts must not change
    got = {r[0]: r[1] for r in jobs.stored_item_quality(spark, root).collect()}
    want = {r[0]: r[1] for r in quality.unpivot_counts(quality.item_money_checks(items)).collect()}
    want["order_items_rows"] = items.count()
    assert got == want


def test_order_status_independent_of_arrival_order(spark, odd_raw):
    orders = odd_raw.shop_orders
    files = parts(orders, 3, order_by=F.col("order_purchase_timestamp").desc())
    source, root = tempfile.mkdtemp(prefix="emporium-src-"), tempfile.mkdtemp(prefix="emporium-run-")
    for f in reversed(files):
        arrive([f], source)
        jobs.run_order_status(spark, source, root)
    got = jobs.current_order_status(spark, f"{root}/order_status_updates")
    want = jobs.order_status_state(orders).select(
        "order_id", F.col("rows_seen").cast("bigint"), "is_delivered", "is_canceled",
        "first_purchase_timestamp", "delivered_customer_date")
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_order_status_table_stays_small(spark, odd_raw):
    source, root = tempfile.mkdtemp(prefix="emporium-src-"), tempfile.mkdtemp(prefix="emporium-run-")
    path = f"{root}/order_status_updates"
    for f in parts(odd_raw.shop_orders, 6):
        arrive([f], source)
        jobs.run_order_status(spark, source, root, merge_every=1)
    assert len([p for p in os.listdir(path) if p.startswith("part=")]) == 4
    want = jobs.order_status_state(odd_raw.shop_orders)
    assert sorted_rows(jobs.current_order_status(spark, path).collect()) == sorted_rows(want.collect())


def test_monthly_sales_stream_equals_batch(spark, odd_raw):
    from emporium.operators import staging

    files = parts(odd_raw.order_items, 3)
    source, root = tempfile.mkdtemp(prefix="emporium-src-"), tempfile.mkdtemp(prefix="emporium-run-")
    arrive(files[:1], source)
    jobs.run_monthly_sales(spark, source, odd_raw.shop_orders, root)
    arrive(files[1:], source)
    jobs.run_monthly_sales(spark, source, odd_raw.shop_orders, root)
    got = jobs.stored_monthly_sales(spark, root)
    orders = staging.stg_orders(odd_raw.shop_orders).where("order_status = 'delivered'").select("order_id", "purchase_month")
    want = jobs.monthly_item_sales(odd_raw.order_items, orders)
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())


def test_streams_of_empty_tables_give_empty_results(spark, odd_raw):
    for table, run, stored in (
        ("shop_orders", jobs.run_order_status, lambda root: jobs.current_order_status(spark, f"{root}/order_status_updates")),
        ("order_items", lambda s, source, root: jobs.run_monthly_sales(s, source, odd_raw.shop_orders, root),
         lambda root: jobs.stored_monthly_sales(spark, root)),
    ):
        source, root = tempfile.mkdtemp(prefix="emporium-src-"), tempfile.mkdtemp(prefix="emporium-run-")
        arrive(parts(getattr(odd_raw, table).limit(0), 1), source)
        run(spark, source, root)
        assert stored(root).collect() == []
