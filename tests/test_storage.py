"""Loading, storing, laying out and exporting tables: exact round trips and safe reruns."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shop_tables import data_dir, sorted_rows
from emporium.plans import batches, csv_import, refresh, repair
from emporium.plans.warehouse import Warehouse
from emporium.sources.raw import CSV_OPTIONS, RawTables, SchemaMismatchError, check_parts, read_raw_table
from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from emporium.sources.store import read_table, replace_table
from golden import GOLDEN, dec, make_raw, ts


@pytest.fixture(scope="module")
def odd_raw(spark):
    return RawTables.read(spark, data_dir("odd"))


def fresh() -> str:
    return tempfile.mkdtemp(prefix="emporium-store-")


def test_rejects_mismatched_parquet(spark, odd_raw):
    root = fresh()
    wrong_type = odd_raw.order_items.withColumn("price", F.col("price").cast("double"))
    wrong_type.write.parquet(f"{root}/order_items.parquet")
    with pytest.raises(SchemaMismatchError):
        read_raw_table(spark, f"{root}/order_items.parquet", "order_items")
    missing = odd_raw.products.drop("cost")
    missing.write.parquet(f"{root}/products.parquet")
    with pytest.raises(SchemaMismatchError):
        read_raw_table(spark, f"{root}/products.parquet", "products")


def test_load_rejects_a_single_bad_part(spark, odd_raw):
    products = odd_raw.products
    for bad in (products.drop("cost"), products.drop("cost").withColumn("costs", F.lit(1)), products.withColumn("cost", F.lit("1"))):
        path = f"{fresh()}/products.parquet"
        products.write.parquet(path)
        check_parts(spark, path, "products")
        bad.write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatchError):
            check_parts(spark, path, "products")


def test_csv_header_must_name_the_columns(spark, odd_raw):
    root = fresh()
    swapped = [{"seller_city": "seller_state", "seller_state": "seller_city"}.get(c, c) for c in RAW_SCHEMAS["sellers"].names]
    odd_raw.sellers.select(*swapped).write.options(**CSV_OPTIONS).csv(f"{root}/sellers.csv")
    with pytest.raises(Exception, match="(?i)header"):
        read_raw_table(spark, f"{root}/sellers.csv", "sellers", fmt="csv").collect()


def test_csv_round_trip_keeps_every_value(spark, odd_raw):
    root = fresh()
    # Made-up review texts for the test: quotes, commas, line breaks, blanks and an empty string.
    tricky = make_raw(spark, {"order_reviews": [
        dict(review_id="t1", order_id="o1", review_comment_message='She said "fine", then\nleft.\r\nBye',
             review_creation_date=ts("2024-01-01 00:00:00.123456")),
        dict(review_id="t2", order_id="o2", review_comment_message=""),
        dict(review_id="t3", order_id="o3", review_comment_message="  "),
        dict(review_id="t4", order_id="o4", review_comment_message="\t"),
        *(dict(review_id=f"u{i}", order_id="o6", review_comment_title=t, review_comment_message=t) for i, t in enumerate(["\\N", "\\", '"', '""', "a\rb", "null", "#c", "\u2028é🎉", "x\\"])),
        dict(review_id="t5", order_id="o5", review_comment_message=None, review_comment_title=" x "),
    ]}).order_reviews
    tables = dict(odd_raw.items())
    tables["order_reviews"] = tables["order_reviews"].unionByName(tricky)
    for name, df in tables.items():
        df.write.options(**CSV_OPTIONS).csv(f"{root}/{name}.csv")
    back = RawTables.read(spark, root, fmt="csv")
    for name, df in tables.items():
        assert sorted_rows(getattr(back, name).collect()) == sorted_rows(df.collect()), name


def test_a_failed_write_keeps_the_stored_rows(spark):
    path = f"{fresh()}/numbers"
    replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id")), path)
    assert read_table(spark, path).count() == 5
    assert replace_table(read_table(spark, path).where("id > 1"), path).count() == 3
    assert replace_table(spark.range(0), path).count() == 0


def test_parts_without_statistics_are_accepted(spark, odd_raw):
    path = f"{fresh()}/sellers.parquet"
    odd_raw.sellers.write.parquet(path)
    os.makedirs(path, exist_ok=True)
    pq.write_table(pq.read_table(path), f"{path}/part-plain.parquet", write_statistics=False)
    check_parts(spark, path, "sellers")


@pytest.mark.parametrize(("header", "row"), [
    ("payment_sequential,order_id,payment_type,payment_installments,payment_value", "1,o1,paypal,1,2.50"),
    ("order_id,payment_sequential,payment_type,payment_installments", "o1,1,paypal,1"),
    ("order_id,payment_sequential,payment_type,payment_installments,Payment_value", "o1,1,paypal,1,2.50"),
    ("order_id,payment_sequential,payment_type,payment_installments,payment_value", "o1,1,paypal,1,2.505"),
    ("order_id,payment_sequential,payment_type,payment_installments,payment_value", "o1,1.0,paypal,1,2.50"),
    ("order_id,payment_sequential,payment_type,payment_installments,payment_value", "o1,1,paypal,1,12345678901.00"),
])
def test_csv_import_keeps_the_earlier_table_when_a_file_does_not_fit(spark, header, row):
    """One made-up file beside good ones is enough to refuse the table."""
    shop, root = make_raw(spark, GOLDEN), fresh()
    csv_import.write_csv_exports(shop, f"{root}/csv")
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in csv_import.import_csv(spark, f"{root}/csv", root).collect()}
    assert report["order_payments", "payment_value"] == (3, 3, None) and report["order_reviews", "review_comment_title"] == (2, 0, 0)
    with open(f"{root}/csv/order_payments.csv/part-extra.csv", "w") as f:
        f.write(f"{header}\n{row}\n")
    with pytest.raises(Exception):
        csv_import.import_csv(spark, f"{root}/csv", root)
    assert read_table(spark, f"{root}/order_payments").count() == 3


def test_grain_repair_keeps_delivered_orders_and_counts_every_row(spark):
    orders = [dict(order_id="o1", order_status="shipped"), dict(order_id="o1", order_status="delivered"), dict(order_id="o1", order_status="delivered"),
              dict(order_id="o1", order_status=None), dict(order_id="o2", order_status="canceled")]
    items = [dict(order_id="o1", order_item_id=None, price=None), dict(order_id="o1", order_item_id=None, price=dec("1.00")), dict(order_id="o1", order_item_id=1)]
    root = fresh()
    counts = {r["table_name"]: tuple(r)[1:] for r in repair.grain_repair(make_raw(spark, {"shop_orders": orders, "order_items": items}), root).collect()}
    assert counts["shop_orders"] == (5, 1, 2, 2) and counts["order_items"] == (3, 0, 1, 2) and counts["sellers"] == (0, 0, 0, 0)
    assert sorted(r["order_status"] for r in read_table(spark, f"{root}/clean_shop_orders").collect()) == ["canceled", "delivered"]
    assert {r["order_status"] for r in read_table(spark, f"{root}/aside_shop_orders").collect()} == {"shipped", None}
    # Only rows that share their key are compared; o2 is clean as it is.
    assert {r["order_id"] for r in read_table(spark, f"{root}/distinct_shop_orders").collect()} == {"o1"}


def test_csv_bad_value_fails_the_load(spark):
    root = fresh()
    with open(f"{root}/sellers.csv", "w") as f:
        f.write("seller_id,seller_company_name,seller_contact_name,seller_contact_gender,seller_contact_age,"
                "seller_zip_code_prefix,seller_city,seller_state\n")
        f.write("s1,Acme,Ann,F,not-a-number,00001,town,ST\n")  # made-up row with a bad age
    with pytest.raises(Exception):
        read_raw_table(spark, f"{root}/sellers.csv", "sellers", fmt="csv").collect()


def test_raw_refresh_replaces_on_rerun(spark, odd_raw):
    root = fresh()
    first = refresh.raw_table_refresh(odd_raw, root).collect()
    second = refresh.raw_table_refresh(odd_raw, root).collect()
    assert sorted_rows(first) == sorted_rows(second)
    counts = {r["table_name"]: r["rows_stored"] for r in second}
    assert counts == {n: df.count() for n, df in odd_raw.items()}
    stored = refresh.stored_raw_tables(spark, root)
    for name in RAW_TABLES:
        assert sorted_rows(getattr(stored, name).collect()) == sorted_rows(getattr(odd_raw, name).collect())


def test_keyed_layout_needs_no_exchange(spark, odd_raw):
    root = fresh()
    out = {r["table_name"]: r["rows_stored"] for r in refresh.keyed_layout(odd_raw, root, buckets=4).collect()}
    assert out == {n: df.count() for n, df in odd_raw.items()}
    assert all(len([f for f in os.listdir(f"{root}/keyed_{n}") if f.endswith(".parquet")]) <= 4 for n in RAW_TABLES)
    items = spark.table("keyed_order_items")
    orders = spark.table("keyed_shop_orders")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = items.groupBy("order_id").count().join(orders, "order_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan


def test_marts_build_export_and_views(spark):
    wh = Warehouse(make_raw(spark, GOLDEN))
    root = fresh()
    built = {r["mart_name"]: r["row_count"] for r in refresh.mart_build(wh, f"{root}/marts").collect()}
    assert built == {"fct_orders": 8, "fct_order_items": 8, "dim_date": 87, "fct_customer_value": 2,
                     "fct_cohort_retention": 2}
    exported = refresh.mart_export(wh, f"{root}/export").collect()
    facts = {(r["mart_name"], r["purchase_month"]): r["rows_written"] for r in exported}
    assert sum(v for (m, _), v in facts.items() if m == "fct_orders") == 8
    back = spark.read.parquet(f"{root}/export/fct_orders").select(*wh.fct_orders.columns)
    assert sorted_rows(back.collect()) == sorted_rows(wh.fct_orders.collect())
    assert os.path.isdir(f"{root}/export/fct_orders/purchase_month=2024-02-01")
    views = {r["view_name"]: r["row_count"] for r in refresh.layered_views(wh).collect()}
    assert len(views) == 13 and views["dim_date"] == 87
    assert spark.sql("SELECT count(*) FROM fct_order_items WHERE is_delivered = 1").first()[0] == 7


def test_full_refresh_rerun_gives_same_tables(spark):
    root = fresh()
    first = refresh.full_refresh(spark, data_dir("sf0.001"), root).collect()
    dash = sorted_rows(read_table(spark, f"{root}/dashboard/calendar_sales").collect())
    second = refresh.full_refresh(spark, data_dir("sf0.001"), root).collect()
    assert first == second
    assert sorted_rows(read_table(spark, f"{root}/dashboard/calendar_sales").collect()) == dash
    stored = {n for n in os.listdir(f"{root}/dashboard")}
    assert len(stored) == 10


def test_incremental_months_match_full_rebuild(spark, odd_raw):
    from emporium.operators import metrics

    root = fresh()
    late = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    earlier = odd_raw.replace(**{n: getattr(odd_raw, n).where(~late) for n in ("shop_orders", "order_items", "order_reviews")})
    batch = odd_raw.replace(
        **{n: getattr(odd_raw, n).where(late) for n in ("shop_orders", "order_items", "order_reviews")},
        **{n: getattr(odd_raw, n).limit(0) for n in ("order_payments", "customers", "products", "sellers", "geolocation")},
    )
    refresh.start_monthly_sales(earlier, root)
    got = refresh.apply_batch(batch, root, "late")
    want = metrics.monthly_sales(Warehouse(odd_raw).fct_orders)
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
    again = refresh.apply_batch(batch, root, "late")
    assert sorted_rows(again.collect()) == sorted_rows(want.collect())
    first = refresh.start_monthly_sales(earlier, root)
    assert sorted_rows(first.collect()) == sorted_rows(metrics.monthly_sales(Warehouse(earlier).fct_orders).collect())


def test_batch_leaves_other_months_untouched(spark):
    root = fresh()
    shop = make_raw(spark, GOLDEN)
    month = F.col("order_purchase_timestamp") >= F.lit("2024-02-01").cast("timestamp_ntz")
    none = {n: df.limit(0) for n, df in shop.items()}
    refresh.start_monthly_sales(shop.replace(shop_orders=shop.shop_orders.where(~month)), root)

    def files():
        return {(folder, f) for folder, _, names in os.walk(f"{root}/monthly_sales") for f in names if f.startswith("part-")}

    before = files()
    assert before and not any("2024-02" in folder for folder, _ in before)
    refresh.apply_batch(shop.replace(**{**none, "shop_orders": shop.shop_orders.where(month)}), root, "february")
    added = files() - before
    assert before < files() and all("2024-02" in folder for folder, _ in added)


def test_batches_bring_all_marts_up_to_date(spark, odd_raw):
    """Late rows of every table; an item whose order arrives later leaves the rows without a month."""
    keys = {"shop_orders": "order_id", "order_items": "product_id", "order_payments": "order_id", "order_reviews": "review_id",
            "customers": "customer_id", "products": "product_id", "sellers": "seller_id", "geolocation": "zip_code_prefix"}
    late = {n: F.coalesce(F.pmod(F.xxhash64(k), F.lit(6)) == 0, F.lit(False)) for n, k in keys.items()}
    part = lambda keep: RawTables.from_mapping({n: df.where(late[n] == keep) for n, df in odd_raw.items()})
    root = fresh()
    batches.start_store(part(False), root)
    batches.apply_batch(part(True), root, "late")
    batches.apply_batch(part(True), root, "late")
    wh = Warehouse(odd_raw)
    for name in ("fct_orders", "fct_order_items", "dim_date", "fct_customer_value", "fct_cohort_retention"):
        assert sorted_rows(batches.stored_mart(spark, root, name).select(wh.relation(name).columns).collect()) == sorted_rows(wh.relation(name).collect()), name


def test_a_batch_of_one_month_leaves_the_files_of_others(spark):
    root, shop = fresh(), make_raw(spark, GOLDEN)
    none = {n: df.limit(0) for n, df in shop.items()}
    arriving = F.col("order_id").isin("o2", "o8")
    batches.start_store(shop.replace(shop_orders=shop.shop_orders.where(~arriving)), root)
    files = lambda: {(folder, f) for folder, _, names in os.walk(f"{root}/marts/fct_order_items") for f in names if f.startswith("part-")}
    before = files()
    assert batches.stored_mart(spark, root, "fct_order_items").where("purchase_month IS NULL").count() == 2
    batches.apply_batch(RawTables.from_mapping(none | {"shop_orders": shop.shop_orders.where(arriving)}), root, "february")
    assert all("2024-02" in folder for folder, _ in before ^ files())
    assert batches.stored_mart(spark, root, "fct_order_items").where("purchase_month IS NULL").count() == 0
    after = files()
    batches.apply_batch(shop, root, "february")
    assert files() == after


def test_order_totals_shuffle_items_once(spark, odd_raw):
    plan = Warehouse(odd_raw).order_items_agg._jdf.queryExecution().sparkPlan().toString()
    assert "Expand" not in plan and plan.count("HashAggregate") == 2


def test_an_order_without_a_time_stays_undated_through_batches(spark):
    """One order has a dated row and one without a time; its items belong to both."""
    root, shop = fresh(), make_raw(spark, GOLDEN)
    timeless = shop.shop_orders.where("order_id = 'o1'").withColumn("order_purchase_timestamp", F.lit(None).cast("timestamp_ntz"))
    none = {n: df.limit(0) for n, df in shop.items()}
    batches.start_store(shop, root)
    batches.apply_batch(RawTables.from_mapping(none | {"shop_orders": timeless}), root, "timeless")
    wh = Warehouse(shop.replace(shop_orders=shop.shop_orders.unionByName(timeless)))
    for name in ("fct_orders", "fct_order_items"):
        assert sorted_rows(batches.stored_mart(spark, root, name).select(wh.relation(name).columns).collect()) == sorted_rows(wh.relation(name).collect()), name


def test_metrics_from_stored_ones_equal_those_from_the_facts(spark, odd_raw):
    from emporium.operators import dashboard, metrics

    root = fresh()
    orphaned = odd_raw.replace(customers=odd_raw.customers.where(F.pmod(F.xxhash64("customer_id"), F.lit(4)) != 0))
    wh = refresh.stored_marts(Warehouse(orphaned), f"{root}/marts")
    refresh.metrics_refresh(wh, f"{root}/metrics")
    stored = lambda name: read_table(spark, f"{root}/metrics/{name}")
    values = metrics.customer_value(wh.fct_orders)
    assert values.where("customer_unique_id IS NULL").count() == 1
    assert sorted_rows(stored("customer_value").collect()) == sorted_rows(values.collect())
    assert sorted_rows(stored("repeat_customer_contribution").collect()) == sorted_rows(metrics.repeat_customer_contribution(values).collect())
    assert sorted_rows(stored("monthly_category_share").collect()) == sorted_rows(metrics.monthly_category_share(wh.fct_order_items).collect())
    shares = dashboard.share_of_categories(stored("category_performance"))
    assert sorted_rows(shares.collect()) == sorted_rows(dashboard.category_revenue_share(wh.fct_order_items).collect())
