"""Data-quality reports over the raw layer.

The reports only measure: no row is rejected or repaired. Each table is
scanned once per report, with all its checks evaluated in one aggregate,
and the named counts are unpivoted into ``(check_name, value)`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import count_if, key_digest, pct
from emporium.sources.raw import RawTables
from emporium.sources.schemas import GRAIN_KEYS


def unpivot_counts(one_row: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into (check_name, value) rows, in column order."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("value")) for c in one_row.columns]
    )
    return one_row.select(F.inline(pairs))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- grain counts ---------------------------------------------------------


def _distinct_key(cols: tuple[str, ...]) -> Column:
    """Distinct count of a key; a composite key counts even with NULL parts (NULL equals NULL)."""
    if len(cols) == 1:
        return F.count_distinct(key_digest(cols[0]))
    return F.count_distinct(F.struct(key_digest(cols[0]), *cols[1:]))


def dq_grain_counts(raw: RawTables) -> DataFrame:
    """Row counts and distinct grain-key counts for every raw table (18 checks)."""
    n = F.count(F.lit(1))
    reports = [
        raw.customers.agg(
            n.alias("customers_rows"),
            _distinct_key(("customer_id",)).alias("customers_distinct_customer_id"),
            _distinct_key(("customer_unique_id",)).alias("customers_distinct_customer_unique_id"),
        ),
        raw.shop_orders.agg(
            n.alias("orders_rows"),
            _distinct_key(("order_id",)).alias("orders_distinct_order_id"),
        ),
        raw.order_items.agg(
            n.alias("order_items_rows"),
            _distinct_key(("order_id", "order_item_id")).alias("order_items_distinct_order_item_key"),
        ),
        raw.order_payments.agg(
            n.alias("order_payments_rows"),
            _distinct_key(("order_id", "payment_sequential")).alias("order_payments_distinct_payment_key"),
        ),
        raw.order_reviews.agg(
            n.alias("order_reviews_rows"),
            _distinct_key(("review_id",)).alias("order_reviews_distinct_review_id"),
            _distinct_key(("order_id",)).alias("order_reviews_distinct_order_id"),
        ),
        raw.products.agg(
            n.alias("products_rows"),
            _distinct_key(("product_id",)).alias("products_distinct_product_id"),
        ),
        raw.sellers.agg(
            n.alias("sellers_rows"),
            _distinct_key(("seller_id",)).alias("sellers_distinct_seller_id"),
        ),
        raw.geolocation.agg(
            n.alias("geolocation_rows"),
            _distinct_key(("zip_code_prefix",)).alias("geolocation_distinct_zip_code_prefix"),
        ),
    ]
    return _union([unpivot_counts(r) for r in reports])


# --- orphans --------------------------------------------------------------


def _orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Child rows whose key matches no parent row; a NULL key is an orphan.

    NULL keys are counted apart from the anti join: they can never match,
    and left in the join they would all hash to a single task.
    """
    k = F.col(key)
    keys, parents = child.select(key_digest(key).alias(key)), parent.select(key_digest(parent_key).alias(key))
    unmatched = keys.where(k.isNotNull()).join(parents, key, "left_anti")
    orphans = keys.where(k.isNull()).unionByName(unmatched)
    return orphans.agg(F.count(F.lit(1)).alias(name))


def dq_orphans(raw: RawTables) -> DataFrame:
    """Counts of child rows without a parent (6 checks)."""
    checks = [
        _orphan_count(raw.shop_orders, "customer_id", raw.customers, "customer_id", "orders_without_customer"),
        _orphan_count(raw.order_items, "order_id", raw.shop_orders, "order_id", "order_items_without_order"),
        _orphan_count(raw.order_payments, "order_id", raw.shop_orders, "order_id", "order_payments_without_order"),
        _orphan_count(raw.order_reviews, "order_id", raw.shop_orders, "order_id", "order_reviews_without_order"),
        _orphan_count(raw.order_items, "product_id", raw.products, "product_id", "order_items_without_product"),
        _orphan_count(raw.order_items, "seller_id", raw.sellers, "seller_id", "order_items_without_seller"),
    ]
    return _union([unpivot_counts(c) for c in checks])


# --- status distribution --------------------------------------------------


def dq_status_distribution(raw: RawTables) -> DataFrame:
    """Count and share of order rows per exact status value, largest first."""
    g = raw.shop_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders_count"))
    total = F.sum("orders_count").over(Window.partitionBy())
    return g.select("order_status", "orders_count", pct("orders_count", total).alias("share_pct")).orderBy(
        F.col("orders_count").desc()
    )


# --- money checks ---------------------------------------------------------


def money_conditions() -> dict[str, list[tuple[str, Column]]]:
    """The twelve money checks per table, as (check_name, failing-row predicate)."""
    c = F.col
    return {
        "order_items": [
            ("order_items_price_null", c("price").isNull()),
            ("order_items_price_less_or_equal_zero", c("price") <= 0),
            ("freight_value_null", c("freight_value").isNull()),
            ("freight_value_negative", c("freight_value") < 0),
            ("discount_rate_null", c("discount_rate").isNull()),
            ("discount_rate_out_of_range", (c("discount_rate") < 0) | (c("discount_rate") > 1)),
        ],
        "order_payments": [
            ("payment_value_null", c("payment_value").isNull()),
            ("payment_value_less_or_equal_zero", c("payment_value") <= 0),
        ],
        "products": [
            ("product_cost_null", c("cost").isNull()),
            ("product_price_null", c("price").isNull()),
            ("product_cost_negative", c("cost") < 0),
            ("product_price_less_or_equal_zero", c("price") <= 0),
        ],
    }


def date_conditions() -> list[tuple[str, Column]]:
    """The four lifecycle-order checks; equal times and NULLs pass."""
    c = F.col
    purchase = c("order_purchase_timestamp")
    return [
        ("approved_before_purchase", c("order_approved_at") < purchase),
        ("carrier_before_purchase", c("order_delivered_carrier_date") < purchase),
        ("customer_delivery_before_purchase", c("order_delivered_customer_date") < purchase),
        ("customer_delivery_before_carrier", c("order_delivered_customer_date") < c("order_delivered_carrier_date")),
    ]


def item_money_checks(items: DataFrame) -> DataFrame:
    """The six item money checks as one row of counts."""
    return items.agg(*[count_if(cond).alias(name) for name, cond in money_conditions()["order_items"]])


def dq_money(raw: RawTables) -> DataFrame:
    """Counts of missing and out-of-range money values (12 checks)."""
    conds = money_conditions()
    frames = [
        item_money_checks(raw.order_items),
        raw.order_payments.agg(*[count_if(cond).alias(n) for n, cond in conds["order_payments"]]),
        raw.products.agg(*[count_if(cond).alias(n) for n, cond in conds["products"]]),
    ]
    return _union([unpivot_counts(f) for f in frames])


# --- dates ----------------------------------------------------------------


def dq_date_range(raw: RawTables) -> DataFrame:
    """Earliest and latest purchase, delivery and estimated delivery timestamps."""
    o = raw.shop_orders
    return o.agg(
        F.min("order_purchase_timestamp").alias("min_purchase_date"),
        F.max("order_purchase_timestamp").alias("max_purchase_date"),
        F.min("order_delivered_customer_date").alias("min_customer_delivery_date"),
        F.max("order_delivered_customer_date").alias("max_customer_delivery_date"),
        F.min("order_estimated_delivery_date").alias("min_estimated_delivery_date"),
        F.max("order_estimated_delivery_date").alias("max_estimated_delivery_date"),
    )


def dq_date_logic(raw: RawTables) -> DataFrame:
    """Counts of order rows whose lifecycle timestamps are strictly out of order (4 checks)."""
    return unpivot_counts(raw.shop_orders.agg(*[count_if(cond).alias(n) for n, cond in date_conditions()]))


# --- the combined report --------------------------------------------------


def data_quality_report(raw: RawTables) -> DataFrame:
    """All 40 named checks, labelled with their report."""
    parts = [
        ("grain", dq_grain_counts(raw)),
        ("orphans", dq_orphans(raw)),
        ("money", dq_money(raw)),
        ("date_logic", dq_date_logic(raw)),
    ]
    return _union([df.select(F.lit(name).alias("report"), "check_name", "value") for name, df in parts])


# --- row-level findings ---------------------------------------------------


def _key_text(cols: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def dq_duplicate_keys(raw: RawTables) -> DataFrame:
    """Every grain key found in two or more rows, with its row count and distinct whole rows.

    Distinct whole rows are counted by a digest of all columns, so NULL equals NULL and
    long texts are not shuffled; 1 means the rows are pure repeats.
    """
    frames = []
    for table, key in GRAIN_KEYS.items():
        df: DataFrame = getattr(raw, table)
        values = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
        g = (
            df.select(*key, F.unhex(F.sha2(values, 256)).alias("digest"))
            .groupBy(*key)
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("digest").alias("distinct_rows"),
            )
            .where(F.col("rows") >= 2)
        )
        frames.append(g.select(F.lit(table).alias("table_name"), _key_text(key).alias("key_value"), "rows", "distinct_rows"))
    return _union(frames)


def _failing(df: DataFrame, table: str, checks: list[tuple[str, Column]], key1: str, key2: str | None) -> DataFrame:
    """One output row per (row, failed check); a single scan of the table."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    failed = F.filter(names, lambda x: x.isNotNull())
    k2 = F.col(key2).cast("string") if key2 else F.lit(None).cast("string")
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(failed).alias("check_name"),
        F.col(key1).alias("key1"),
        k2.alias("key2"),
    )


def dq_failing_rows(raw: RawTables) -> DataFrame:
    """Flag each raw row failing a money or date-order check: one row per failure."""
    conds = money_conditions()
    return _union(
        [
            _failing(raw.order_items, "order_items", conds["order_items"], "order_id", "order_item_id"),
            _failing(raw.order_payments, "order_payments", conds["order_payments"], "order_id", "payment_sequential"),
            _failing(raw.products, "products", conds["products"], "product_id", None),
            _failing(raw.shop_orders, "shop_orders", date_conditions(), "order_id", None),
        ]
    )


def dq_geolocation_conflicts(geolocation: DataFrame) -> DataFrame:
    """Zip prefixes whose rows disagree on city or state, with the values staging keeps."""
    g = geolocation.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("geolocation_city").alias("distinct_cities"),
        F.count_distinct("geolocation_state").alias("distinct_states"),
        F.min("geolocation_city").alias("chosen_city"),
        F.min("geolocation_state").alias("chosen_state"),
    )
    return g.where((F.col("distinct_cities") > 1) | (F.col("distinct_states") > 1))
