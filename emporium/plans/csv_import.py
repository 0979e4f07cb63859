"""CSV exports of the raw tables, written and loaded without losing a character."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.raw import CSV_OPTIONS, RawTables, read_raw_table, table_path
from emporium.sources.schemas import RAW_TABLES
from emporium.sources.store import replace_table


def write_csv_exports(raw: RawTables, folder: str) -> None:
    """Write each raw table to ``<folder>/<table>.csv``, with a header in every file."""
    for name, df in raw.items():
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(table_path(folder, name, "csv"))


def import_csv(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the eight CSV exports in ``folder`` and store each table under ``target``, replacing earlier contents.

    A file whose header lacks, adds, renames or reorders a column, or a value that does not
    fit its type, fails the table's load; what was stored before stays. Returns, from the
    stored tables, each column's rows, values and bytes of text.
    """
    reports = []
    earlier = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")  # or a header in other letters would pass
    try:
        stored = {name: replace_table(read_raw_table(spark, table_path(folder, name, "csv"), name, "csv"), f"{target}/{name}") for name in RAW_TABLES}
    finally:
        spark.conf.set("spark.sql.caseSensitive", earlier)
    for name, df in stored.items():
        none = F.lit(None).cast("bigint")
        size = lambda f: F.coalesce(F.sum(F.octet_length(f.name).cast("bigint")), F.lit(0)) if f.dataType.simpleString() == "string" else none
        facts = [F.struct(F.count(f.name).alias("filled_values"), size(f).alias("text_bytes")).alias(f.name) for f in df.schema.fields]
        found = df.agg(F.count(F.lit(1)).alias("rows_loaded"), *facts)
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), "rows_loaded", f"{c}.filled_values", f"{c}.text_bytes") for c in df.columns])
        reports.append(found.select(F.lit(name).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.unionByName, reports)
