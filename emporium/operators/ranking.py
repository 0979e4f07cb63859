"""Exact ranks and numberings without funnelling all rows, or one large group, through one task.

A window with an ``orderBy`` but no ``partitionBy`` sorts every row in a single
task. ``quintile_scores`` finds the same ranks from the distinct values of each
measure, ranked in buckets of similar size, and keeps only the values at which a
score begins. ``number_within`` numbers the rows of groups of any size by sorting
all rows into ranges of similar size.

Only bounded tables (one row per measure, bucket or range) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import cut_lineage

KEY = "decimal(38,6)"  # common type for the ranked values (ints, counts, money)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery; Spark computes the aggregate once
    and hands its one value per column to every task, so this is a map-side
    operation with no join.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def _buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def quintile_scores(df: DataFrame, measures: dict[str, tuple[str, bool]]) -> DataFrame:
    """Add ``<name>`` = ``1 + floor(5 * rows ranked below / rows)``, from 1 to 5, per measure.

    ``measures`` maps an output name to (column, descending). Rows ranked below have a
    strictly lower value, or with ``descending`` a strictly greater one. A NULL scores 1;
    it ranks below every value, but is greater than none. Equal values score alike.

    ``df`` is read twice; pass a stored relation when it is expensive to compute.
    """
    ranked_value = {name: ((-F.col(c)) if desc else F.col(c)).cast(KEY) for name, (c, desc) in measures.items()}
    pairs = F.array(*[F.struct(F.lit(name).alias("_m"), v.alias("_v")) for name, v in ranked_value.items()])
    descending = F.col("_m").isin([name for name, (_, desc) in measures.items() if desc])
    counts = (
        df.select(F.inline(pairs))
        .groupBy("_m", "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_below", F.when(descending & F.col("_v").isNull(), F.lit(0)).otherwise(F.col("_n")))
    )

    n_buckets = _buckets(df)
    probs = [i / n_buckets for i in range(1, n_buckets)] or [0.5]
    bounds = (
        counts.where(F.col("_v").isNotNull())
        .groupBy("_m")
        .agg(F.percentile_approx(F.col("_v").cast("double"), probs, 10_000).alias("_bounds"))
    )
    # One row per measure: bounded by the number of measures.
    with_bounds = counts.join(F.broadcast(bounds), "_m", "left")
    bucket = F.when(F.col("_v").isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(F.coalesce("_bounds", F.array().cast("array<double>")), lambda b: b < F.col("_v").cast("double")))
    )
    counts = with_bounds.select("_m", "_v", "_n", "_below", bucket.alias("_b"))

    below = Window.partitionBy("_m", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_local", F.coalesce(F.sum("_below").over(below), F.lit(0)))
    per_bucket = counts.groupBy("_m", "_b").agg(F.sum("_below").alias("_bn"), F.sum("_n").alias("_rows"))
    earlier = Window.partitionBy("_m").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per measure and bucket: bounded by measures x buckets.
    offsets = per_bucket.select(
        "_m",
        "_b",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy("_m")).alias("_total"),
    )
    ranked = local.join(F.broadcast(offsets), ["_m", "_b"])
    # The lowest value of each score above 1: one row of four values per measure.
    fifths = 5 * (F.col("_local") + F.col("_offset"))
    begins = ranked.agg(
        *[
            F.min(F.when((F.col("_m") == name) & (fifths >= k * F.col("_total")), F.col("_v"))).alias(f"{name}_{k}")
            for name in measures
            for k in range(1, 5)
        ]
    ).first()
    scores = {
        name: sum((F.coalesce((v >= F.lit(begins[f"{name}_{k}"])).cast("int"), F.lit(0)) for k in range(1, 5)), F.lit(1))
        for name, v in ranked_value.items()
    }
    return df.withColumns(scores)


def in_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sort rows into ranges of ``cols`` of similar size and store them with the range's number, ``_range``.

    Ranges follow the order of ``cols`` and rows equal in them share one.
    """
    return cut_lineage(df.repartitionByRange(_buckets(df), *cols).withColumn("_range", F.spark_partition_id()))


def number_within(df: DataFrame, group_cols: list[str], order_col: str, out: str) -> DataFrame:
    """Add ``out`` = ``row_number()`` over ``group_cols`` ordered by ``order_col``.

    ``group_cols`` must be non-NULL. Rows are numbered within their group and range; a
    group that goes on from earlier ranges is shifted by its rows there. A range goes on
    with one group at most, so there are no more shifts than ranges.
    """
    ranged = in_ranges(df, [*group_cols, order_col])
    part = [*group_cols, "_range"]
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ranged.groupBy(*part)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*part, F.sum("_rows").over(earlier).alias("_shift"))
        .where(F.col("_shift").isNotNull())
    )
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*part).orderBy(order_col)))
    number = F.col("_local") + F.coalesce("_shift", F.lit(0))
    return numbered.join(F.broadcast(shifts), part, "left").select(*df.columns, number.cast("bigint").alias(out))


def neighbour_within(df: DataFrame, group_col: str, order_col: str, value_col: str, out: str, following: bool = False) -> DataFrame:
    """Add ``out``, a struct with the ``value`` that ``value_col`` has in the group's previous row, or in the ``following`` one.

    It is NULL in the group's first (last) row. Rows are sorted into ranges as in
    ``number_within``, so a large group is split; what lies next to a range is passed on
    to it. ``order_col`` must be non-NULL and not repeat within a group.
    """
    ranged = in_ranges(df.withColumn("_value", F.struct(F.col(value_col).alias("value"))), [group_col, order_col])
    ahead = F.lead if following else F.lag
    inside = Window.partitionBy(group_col, "_range").orderBy(order_col)
    nearest = F.min_by if following else F.max_by
    ends = ranged.groupBy(group_col, "_range").agg(nearest("_value", order_col).alias("_end"))
    beyond = ahead("_end").over(Window.partitionBy(group_col).orderBy("_range"))
    # At most one group goes on from a range to the next.
    passed = ends.select(group_col, "_range", beyond.alias("_beyond")).where(F.col("_beyond").isNotNull())
    found = ranged.withColumn("_inside", ahead("_value").over(inside)).join(F.broadcast(passed), [group_col, "_range"], "left")
    return found.select(*df.columns, F.coalesce("_inside", "_beyond").alias(out))
