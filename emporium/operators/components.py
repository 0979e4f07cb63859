"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node linked to a smaller one, directly or not.

    Alternates two steps until nothing changes. Each hangs nodes to the smallest
    neighbour they know: first the larger neighbours of a node, then its smaller ones.
    Paths halve in length each time, so a few rounds are enough. Each round is stored
    in the checkpoint folder; only a count and a checksum reach the driver. Null ends,
    loops and repeated edges are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, before = cut_lineage(links.distinct()), None
    while True:
        lowest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
        raised = links.join(lowest, links["low"] == lowest["node"], "left").select(
            "high", F.coalesce("lowest", "low").alias("low")
        ).distinct()
        lowest = raised.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
        near = raised.join(lowest, raised["high"] == lowest["node"])
        hung = near.select(F.explode(F.array(F.struct("high", F.col("lowest").alias("low")), F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))).alias("link"))
        links = cut_lineage(hung.select("link.high", "link.low").where("high <> low").distinct())
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = after
