"""Bringing the raw tables to their documented grain."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.raw import RawTables
from emporium.sources.schemas import GRAIN_KEYS
from emporium.sources.store import replace_table, replace_tables, row_count


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """Each distinct row once, with its ``_copies``, a ``_digest`` of its values and its ``_rank`` among rows of its key."""
    values = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_digest", F.sha2(values, 256))
    # A delivered order is kept before any other row of it.
    first = ~F.col("order_status").eqNullSafe("delivered") if name == "shop_orders" else F.lit(False)
    return counted.withColumn("_rank", F.struct(first.alias("other"), "_digest"))


def grain_repair(raw: RawTables, target: str) -> DataFrame:
    """Store seven clean tables with one row per key, ``clean_<table>``, and the conflicting rows, ``aside_<table>``.

    Of equal rows one stays. Of different rows with one key, one is kept unchanged and each
    other one set aside; a digest of the values decides, so a rerun keeps the same ones. Keys
    are brought together as their best row only, so a key with very many rows is no burden.
    The raw tables are only read. Returns each table's counts.
    """
    counts = []
    for name, key in GRAIN_KEYS.items():
        df: DataFrame = getattr(raw, name)
        # Most keys have one row, which is clean as it is. Keys with one hash may differ: then their rows are compared for nothing.
        coded = df.withColumn("_code", F.xxhash64(*key))
        shared = coded.groupBy("_code").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_code")
        shared = replace_table(shared, f"{target}/shared_{name}")
        single = coded.join(shared, "_code", "left_anti").select(df.columns)
        rows = replace_table(_numbered(coded.join(shared, "_code", "left_semi").select(df.columns), name), f"{target}/distinct_{name}")
        kept = rows.groupBy(*key).agg(F.min("_rank").alias("_rank")).select(F.col("_rank._digest").alias("_kept"))
        clean = single.unionByName(rows.join(kept, rows["_digest"] == kept["_kept"], "left_semi").select(df.columns))
        aside = rows.join(kept, rows["_digest"] == kept["_kept"], "left_anti").select(df.columns)
        stored = replace_tables({f"{target}/clean_{name}": clean, f"{target}/aside_{name}": aside})
        repeats = rows.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeats_dropped"))
        size = lambda part: row_count(part).scalar()
        sizes = [size(df).alias("rows_read"), "repeats_dropped", size(stored[f"{target}/aside_{name}"]).alias("rows_set_aside"), size(stored[f"{target}/clean_{name}"]).alias("rows_kept")]
        counts.append(repeats.select(F.lit(name).alias("table_name"), *sizes))
    return reduce(DataFrame.unionByName, counts)
