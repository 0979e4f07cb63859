"""Stored tables: replace-only Parquet folders, key-bucketed tables and BI exports.

Every write replaces the target, never appends, so running a job twice, or
again after a stop part-way, leaves the same rows as one clean run. Spark's
commit protocol makes each write all-or-nothing per task, so a lost
executor's partial files never become visible.

A table has two slots. A write goes to the one that is not in use, which takes over
when Spark marks it as complete. A write that fails leaves the earlier rows as they were.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Independent writes submitted at once; Spark schedules their tasks side by
# side, so small result sets do not leave the cluster idle between jobs.
CONCURRENT_WRITES = 8


SLOTS = ("slot-a", "slot-b")

# Ids are long texts of few different characters: zstd stores them in about half the room of the default codec.
CODEC = "zstd"


def _slots(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """When each slot of a table was completed (0: not complete), latest first."""
    jvm = spark.sparkContext._jvm
    found = []
    for slot in SLOTS:
        mark = jvm.org.apache.hadoop.fs.Path(f"{path}/{slot}/_SUCCESS")
        files = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found.append((files.getFileStatus(mark).getModificationTime() if files.exists(mark) else 0, slot))
    return sorted(found, reverse=True)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the table at ``path`` in place of what it held, and return the stored table."""
    free = _slots(df.sparkSession, path)[-1][1]
    df.write.mode("overwrite").parquet(f"{path}/{free}", compression=CODEC)
    return read_table(df.sparkSession, path, df)


def export_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), codec: str | None = None) -> DataFrame:
    """Write ``df`` to the folder ``path`` itself, replacing its content, for tools that read plain Parquet folders."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_tables(frames: dict[str, DataFrame], workers: int = CONCURRENT_WRITES) -> dict[str, DataFrame]:
    """Write several independent tables (path -> DataFrame) concurrently; return the stored tables."""
    if len(frames) <= 1 or workers <= 1:
        return {path: replace_table(df, path) for path, df in frames.items()}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {path: pool.submit(replace_table, df, path) for path, df in frames.items()}
        return {path: f.result() for path, f in futures.items()}


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored table or a plain Parquet folder; with ``like``, restore its schema and column order exactly."""
    completed, slot = _slots(spark, path)[0]
    path = f"{path}/{slot}" if completed else path
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path, compression=CODEC)
    )


def replace_bucketed_table(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as catalog table ``name`` at ``path``, hash-bucketed and sorted by ``key``.

    Tables bucketed alike on the same key join and aggregate on it without an
    exchange. Rows are dealt out by bucket first, so each bucket is one file. An
    earlier table of that name is replaced.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(name)
    )
    return spark.table(name)


def row_count(df: DataFrame, **labels) -> DataFrame:
    """A one-row frame: the given label columns and ``rows``, the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(*[F.lit(v).alias(k) for k, v in labels.items()], "rows")
