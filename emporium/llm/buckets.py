"""Comparing all members of a bucket with each other, however large the bucket is.

Candidate search puts rows that may match into common buckets. A bucket is cut into
blocks, and every pair of blocks becomes a group of its own: no task ever holds more
than two blocks of one bucket, and the pairs are formed inside the task only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
_GROUP = ("bucket", "low", "high")


def deal_blocks(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``bucket`` and ``node`` of every bucket with two nodes or more, with the pair of blocks to compare.

    ``low`` and ``high`` number the pair of blocks and ``side`` (0 or 1) says to which of
    them the row belongs. ``members`` must not repeat a node within a bucket.
    """
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    return (
        members.join(sizes, "bucket")
        .select("bucket", "node", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"), blocks.alias("blocks"))
        .select("bucket", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "bucket", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
        )
    )


def by_group(dealt: DataFrame) -> DataFrame:
    """Bring the rows of each group together, in order, for ``groups``."""
    return dealt.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "node")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted batches, each with the rows at which its groups start and the end."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        starts = _starts(held)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts
            held = held.slice(starts[-1])
    if held is not None:
        yield held, np.append(_starts(held), held.num_rows)


def _starts(table: pa.Table) -> np.ndarray:
    change = np.zeros(table.num_rows, dtype=bool)
    change[0] = True
    for name in _GROUP:
        values = table.column(name).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def comparable(side: np.ndarray, low: int, high: int) -> np.ndarray | bool:
    """Which pairs of a group's rows this group has to compare: those between its two blocks, or all of one block."""
    return True if low == high else side[:, None] != side[None, :]
