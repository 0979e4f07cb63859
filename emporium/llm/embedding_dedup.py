"""Near-duplicate vectors: random-hyperplane hashing, exact cosines and connected components.

A hyperplane gives a vector one bit, the side it lies on, and close vectors agree in
most bits. Vectors of a label that agree in all bits of one of several tables are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.buckets import by_group, comparable, deal_blocks, groups
from emporium.llm.components import spanning_forest
from emporium.operators.components import connected_components
from emporium.session import cut_lineage

MIN_COSINE = 0.98
# Two vectors at the least cosine agree in a bit with probability 0.936, so they share a
# bucket in at least one of 24 tables of 16 bits with probability 0.99997.
TABLES, BITS = 24, 16


@cache
def _hyperplanes(dimensions: int, tables: int, bits: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, tables * bits))


def sign_codes(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """One number of ``bits`` bits per vector and table."""
    sides = (vectors @ _hyperplanes(vectors.shape[1], tables, bits) > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits))


def link_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = MIN_COSINE, tables: int = TABLES, bits: int = BITS) -> DataFrame:
    """One row per input row: ``id_col``, n_links, component_id and kept.

    Vectors with equal labels and a cosine of at least ``min_cosine`` are linked.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest id that links
    reach and ``kept`` marks that row. All reported links are exact; hashing misses a
    pair at the least cosine with a probability of a few in 100,000, closer ones less.

    Rows with a null label, a null or zero vector, or null or non-finite components
    link with nothing and are kept. Repeated vectors link with each other, and
    repeated rows stay. Vectors of different length are not compared. An empty table
    gives an empty result. Other columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Equal vectors are one node that counts as often as it occurs.
    nodes = rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    nodes = cut_lineage(nodes.withColumn("node", F.monotonically_increasing_id()))

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                vectors = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, length)
                codes = sign_codes(vectors, tables, bits)
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(list(codes), pa.list_(pa.int64()))], names=["node", "codes"])

    codes = nodes.select("node", "vector").mapInArrow(hash_vectors, "node long, codes array<long>")
    known = cut_lineage(nodes.join(codes, "node"))
    members = known.select("node", "label", F.size("vector").alias("length"), F.posexplode("codes").alias("table", "code")).select(
        "node", F.xxhash64("label", "length", "table", "code").alias("bucket"), "table"
    )
    table_of = members.groupBy("bucket").agg(F.min("table").alias("table"))
    dealt = deal_blocks(members.select("bucket", "node")).join(table_of, "bucket")
    dealt = dealt.join(known.select("node", "label", "vector", "codes", "copies"), "node").withColumn("label", F.xxhash64("label"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in groups(batches):
            columns = {c: table.column(c).to_numpy() for c in ("node", "low", "high", "side", "table", "copies", "label")}
            all_vectors, all_codes = table.column("vector").combine_chunks(), table.column("codes").combine_chunks()
            found = []
            for start, end in zip(edges, edges[1:]):
                span = slice(start, end)
                part = {c: v[span] for c, v in columns.items()}
                lengths = all_vectors[start:end].value_lengths().to_numpy()
                if end - start < 2 or lengths.min() != lengths.max():
                    continue
                vectors = all_vectors[start:end].flatten().to_numpy().astype(np.float64).reshape(end - start, -1)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                near = (vectors @ vectors.T >= min_cosine) & comparable(part["side"], part["low"][0], part["high"][0])
                near &= part["label"][:, None] == part["label"][None, :]
                np.fill_diagonal(near, False)
                if not near.any():
                    continue
                ends, parents = spanning_forest(near)
                # A pair counts in the first table in which it shares a bucket.
                codes = all_codes[start:end].flatten().to_numpy().reshape(end - start, -1)
                for earlier in range(part["table"][0]):
                    near &= codes[:, None, earlier] != codes[None, :, earlier]
                links, node = near @ part["copies"], part["node"]
                found.append((node[ends], node[parents], np.zeros(len(ends), dtype=np.int64)))
                found.append((node[links > 0], node[links > 0], links[links > 0]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "links"])

    compared = cut_lineage(by_group(dealt).mapInArrow(compare, "a long, b long, links long"))
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    component = connected_components(compared)
    placed = nodes.join(links, "node", "left").join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(smallest, "component").select(
        F.col("label").alias("l"), F.col("vector").alias("v"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = rows.join(placed, sound & (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left")
    component_id = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )
