"""A profile of every column of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, TimestampNTZType

from emporium.sources.raw import RawTables

# Holds every number of the raw tables.
NUMBER = "decimal(18,8)"


def _value(field: StructField) -> Column:
    """A value as a struct that sorts like the value itself and carries its text; NULL stays NULL."""
    c = F.col(field.name)
    number, text = F.lit(None), c.cast("string")
    if isinstance(field.dataType, TimestampNTZType):
        # Spark drops zeros at the end of the fraction.
        text = F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
    elif not isinstance(field.dataType, StringType):
        number = c
        if isinstance(field.dataType, DecimalType) and field.dataType.scale > 6:
            # A cast may write very small numbers with an exponent.
            text = F.translate(F.format_number(c, field.dataType.scale), ",", "")
    return F.when(c.isNotNull(), F.struct(number.cast(NUMBER).alias("number"), text.alias("text")))


def raw_table_profile(raw: RawTables) -> DataFrame:
    """One row per raw table and column: rows, missing and distinct values, the smallest, largest and most frequent one.

    Each table is read once. Equal values are counted before and after one shuffle, so a value
    in most rows is no burden, and every column is summed up from its distinct values.
    """
    parts = []
    for name, df in raw.items():
        pairs = [F.struct(F.lit(f.name).alias("column_name"), _value(f).alias("value")) for f in df.schema.fields]
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*pairs))))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Columns of empty tables need a row too.
    columns = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name")) for name, df in raw.items() for c in df.columns]
    none = counts.sparkSession.range(1).select(F.inline(F.array(*columns))).withColumns({"value": F.lit(None).cast(counts.schema["value"].dataType), "n": F.lit(0).cast("bigint")})

    filled = F.col("value").isNotNull()
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("less"), "value")))
    found = counts.unionByName(none).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows_count"),
        F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("low"), F.max("value").alias("high"), top.alias("top"),
    )
    return found.select(
        "table_name", "column_name", "rows_count", "null_count", "distinct_count", F.col("low.text").alias("min_value"), F.col("high.text").alias("max_value"),
        F.col("top.value.text").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_count"),
    )
