"""Reading the eight raw export tables with their declared schemas.

Types are declared, never inferred. A Parquet export whose columns or types
differ from the declared schema is rejected before any row is read; a CSV
export must have the declared header and is parsed in FAILFAST mode, so a value
that does not fit its column fails the load instead of silently becoming NULL.
Queries look at one part's footer; loads check every part (``check_parts``).
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from typing import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES


# CSV dialect of the exports: a header line that names the declared columns, double quotes escaped by doubling and line breaks
# kept inside quotes. A missing value has no characters at all, an empty text is a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# How the values of each kind of column are written. Anything else fails the load.
CSV_VALUES = {"int": r"^[+-]?\d+$", "decimal": r"^[+-]?\d+([.]\d{1,%d})?$", "timestamp_ntz": r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([.]\d{1,6})?$"}


class SchemaMismatchError(ValueError):
    """A raw export does not have the declared columns and types."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw export: ``<data_dir>/<name>.<fmt>`` (a file or a folder of parts)."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise when ``found`` differs from ``declared`` in names, order or types."""
    got, want = _describe(found), _describe(declared)
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatchError(
            f"{name}: export does not match its declared schema; "
            f"expected but not found {missing}, found but not declared {extra}"
        )


def check_parts(spark: SparkSession, path: str, name: str) -> None:
    """Raise when any Parquet part of an export lacks a declared column, has another one or another type.

    Two distributed jobs read footers only. The first merges all parts' schemas, which
    shows every extra column and type. The second counts the last column from the footers'
    statistics, which fails on a part with fewer columns than declared. Its settings live in a session
    of their own. It also fails on parts without statistics, so then each part's own schema decides.
    """
    schema = RAW_SCHEMAS[name]
    try:
        check_schema(name, spark.read.option("mergeSchema", True).parquet(path).schema, schema)
    except (PySparkException, Py4JJavaError) as error:
        raise SchemaMismatchError(f"{name}: the parts of the export do not match each other") from error
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    try:
        footers.read.schema(schema).parquet(path).agg(F.count(schema.names[-1])).collect()
    except (PySparkException, Py4JJavaError):
        parts = spark.read.schema(schema).parquet(path).inputFiles()
        with ThreadPoolExecutor(max_workers=32) as pool:
            for found in pool.map(lambda part: spark.read.parquet(part).schema, parts):
                check_schema(name, found, schema)


# Exports already checked in this process, keyed by path and file listing, so
# that repeated queries over an unchanged local export skip the footer read.
_CHECKED: set[tuple] = set()


def _local_signature(path: str) -> tuple | None:
    """Names, sizes and modification times of a local export, or None when not local."""
    if not os.path.exists(path):
        return None
    if os.path.isfile(path):
        st = os.stat(path)
        return ((path, st.st_size, st.st_mtime_ns),)
    with os.scandir(path) as it:
        return tuple(sorted((e.name, e.stat().st_size, e.stat().st_mtime_ns) for e in it if e.is_file()))


def read_raw_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export with its declared schema, failing on a mismatch."""
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        signature = _local_signature(path)
        key = (name, path, signature)
        if signature is None or key not in _CHECKED:
            # Reading the footer is enough to compare the schema; no rows are scanned.
            check_schema(name, spark.read.parquet(path).schema, schema)
            if signature is not None:
                _CHECKED.add(key)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return _read_csv(spark, path, name)
    raise ValueError(f"unsupported raw format: {fmt}")


def _read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV export with its declared types.

    Reading fails on a file whose header differs and on a value that does not fit its
    column. Values are read as text first: Spark's own conversion would round a decimal
    with too many places.
    """
    declared = RAW_SCHEMAS[name]
    # A missing value comes back as this mark, which no text can equal by chance.
    options = CSV_OPTIONS | {"emptyValue": "", "nullValue": f"missing-{uuid.uuid4().hex}", "enforceSchema": "false", "mode": "FAILFAST", "multiLine": "true"}
    text = spark.read.schema(StructType([StructField(c, StringType()) for c in declared.names])).options(**options).csv(path)

    def typed(field: StructField) -> Column:
        kind, value = field.dataType.simpleString(), F.col(field.name)
        if kind == "string":
            return value
        written = CSV_VALUES[kind.split("(")[0]]
        written = written % field.dataType.scale if kind.startswith("decimal") else written
        read = F.when(value.rlike(written), value.try_cast(kind))
        bad = F.raise_error(F.concat(F.lit(f"{name}.{field.name} cannot hold the value "), value))
        return F.when(value.isNull() | read.isNotNull(), read).otherwise(bad.cast(kind)).alias(field.name)

    return text.select(*[typed(f) for f in declared.fields])


@dataclass(frozen=True)
class RawTables:
    """The eight raw tables of one load, as typed DataFrames."""

    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    geolocation: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "RawTables":
        """Read all eight exports found in ``data_dir``."""
        return cls(**{n: read_raw_table(spark, table_path(data_dir, n, fmt), n, fmt) for n in RAW_TABLES})

    @classmethod
    def from_mapping(cls, tables: dict[str, DataFrame]) -> "RawTables":
        return cls(**{n: tables[n] for n in RAW_TABLES})

    def items(self) -> Iterator[tuple[str, DataFrame]]:
        for f in fields(self):
            yield f.name, getattr(self, f.name)

    def union(self, other: "RawTables") -> "RawTables":
        """Rows of both loads, repeats kept."""
        return RawTables(**{n: df.unionByName(getattr(other, n)) for n, df in self.items()})

    def replace(self, **tables: DataFrame) -> "RawTables":
        return RawTables(**{n: tables.get(n, df) for n, df in self.items()})
