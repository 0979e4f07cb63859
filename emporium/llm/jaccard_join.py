"""Exact self-join of texts by the Jaccard similarity of their word n-grams.

The universe of n-grams is hashed into segments. Two similar sets differ in few
n-grams, so by the pigeonhole principle they agree in at least one segment if there
are more segments than differences. The number of segments follows from a set's size
band. A set is indexed under a subset of its segments: the first ones that hold an
n-gram, one more than differences are possible. Where agreement by chance would be
common, some segments are indexed with their one-deletion neighbourhood instead: they
may differ by one n-gram, and each of them makes up for two differences.

Sets that share an indexed segment are compared by parity sketches inside a task,
which drops almost all false pairs. The larger a set, the longer its sketch, so sketches
never fill up. What is left is verified on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.buckets import by_group, comparable, deal_blocks, groups
from emporium.llm.components import spanning_forest
from emporium.llm.steps import Steps
from emporium.llm.textbytes import LOWER, WORD_BYTES, Fingerprints, mix, owners, runs, text_slices
from emporium.operators.components import connected_components

# A band's largest sets are this much larger than its smallest ones.
BAND_GROWTH = 1.4
# A parity sketch has so many bits, or more for a set that could differ from a similar one in over an eighth as many n-grams.
SKETCH_BITS = 1024
# Index entries that one task sorts, about.
TASK_ENTRIES = 1 << 20
# Comparing two sketches inside a task costs this much of shuffling one index entry.
MEETING_COST = 0.02
# The share of a set's n-grams that passages common to many texts are expected to make up.
COMMON_SHARE = 0.1
# The share of all sets that are expected in one size band.
BAND_SHARE = 0.1


class Band(NamedTuple):
    """Sets of ``smallest`` to ``largest`` n-grams, with ``exact`` plain segments and ``near`` ones that may differ by one."""

    smallest: int
    largest: int
    exact: int
    near: int


def most_differences(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """N-grams in which two similar sets can differ, given the sum of their sizes."""
    return (100 - percent) * total // (100 + percent)


def size_bands(largest: int, percent: int, sets: int, growth: float = BAND_GROWTH) -> list[Band]:
    """Bands for all set sizes at which different sets can be similar, with the cheapest segments for each.

    A set costs its index entries and the sets that it meets by chance. In a plain
    segment, those hold nothing there but the same n-grams of a common passage; in one
    that may differ by an n-gram, they hold none or one besides.
    """
    start = 1
    while not most_differences(2 * start + 1, percent):
        start += 1
    bands = []
    while start <= largest:
        end = max(start, math.ceil(start * growth) - 1)
        needed = most_differences(end + end * 100 // percent, percent) + 1
        near = np.unique(np.linspace(0, needed // 2, 64).astype(np.int64))
        plain = _plain_segments(needed - 2 * near, near, end)
        filled = start / (plain + near)
        alone = np.exp(-2 * (1 - COMMON_SHARE) * filled)
        meetings = plain * alone * -np.expm1(-COMMON_SHARE * filled) + near * alone * (1 + 2 * filled)
        best = int(np.argmin(needed - 2 * near + near * (1 + filled) + MEETING_COST * BAND_SHARE * sets * meetings))
        bands.append(Band(start, end, int(plain[best]), int(near[best])))
        start = end + 1
    return bands


def _plain_segments(needed: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
    """So many segments that a set of ``size`` n-grams nearly always fills ``needed`` of them, or twice ``needed``."""
    plain = needed.astype(float)
    for _ in range(20):
        filled = -np.expm1(-size / np.maximum(plain + near, 1))
        plain = np.minimum((needed + np.sqrt(plain) / 2) / filled, 2 * needed)
    return np.ceil(plain).astype(np.int64)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints of each document's word n-grams, and the document of each, in order.

    Words are lower-cased (A-Z). A document with fewer words has its whole sequence as the only n-gram.
    """
    lower = LOWER[data]
    start, end = runs(WORD_BYTES[lower], offsets)
    owner = owners(start, offsets)
    sequence = Fingerprints(Fingerprints(lower).of(start, end))
    first = np.flatnonzero(owner[: max(0, len(start) - words + 1)] == owner[words - 1 :]) if len(start) >= words else np.zeros(0, dtype=np.int64)
    count = np.bincount(owner, minlength=len(offsets) - 1)
    begin = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < words))
    found = np.concatenate([sequence.of(first, first + words), sequence.of(begin[short], begin[short] + count[short])])
    doc = np.concatenate([owner[first], short])
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], doc[new]


def _sums(where: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, dtype=np.uint64)
    np.add.at(sums, where, values)
    return sums


def index_entries(grams: np.ndarray, doc: np.ndarray, sizes: np.ndarray, bands: list[Band], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each document's set is indexed, and the document of each key.

    A set goes into its own band and, if it can be similar to sets of the band below,
    into that one too. The key of a segment is made from the sum of its n-grams'
    fingerprints, so leaving one out is a subtraction.

    If a set and a similar one can differ in d plain segments, the first d + 1 filled
    ones of each have a segment in common. A set that fills fewer is indexed under all
    its plain segments, the empty ones included: two such sets may agree in those only.
    """
    if not bands:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    own = np.searchsorted([b.smallest for b in bands], sizes, side="right") - 1
    ends = np.array([b.largest for b in bands])
    end_below = ends[np.maximum(own - 1, 0)]
    below = np.where((own > 0) & (sizes * percent <= 100 * end_below), own - 1, -1)
    exact, near = np.array([b.exact for b in bands]), np.array([b.near for b in bands])
    keys, docs = [], []
    for band, partner in ((own, sizes * 100 // percent), (below, end_below)):
        segments = np.where(band >= 0, exact[band] + near[band], 0)
        base = np.cumsum(segments) - segments
        used = band[doc] >= 0
        gram, of = grams[used], doc[used]
        segment = (mix(gram) % segments[of].astype(np.uint64)).astype(np.int64)
        sums = _sums(base[of] + segment, gram, int(segments.sum()))
        holder = np.repeat(np.arange(len(sizes)), segments)
        place = np.arange(len(sums)) - base[holder]
        tag = mix((band[holder].astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))

        plain = place < exact[band[holder]]
        filled = plain & (np.bincount(base[of] + segment, minlength=len(sums)) > 0)
        before = np.concatenate(([0], np.cumsum(filled)))
        needed = most_differences(sizes + partner, percent) + 1 - 2 * near[band]
        few = before[base + segments] - before[base] < needed
        chosen = ~plain | filled & (before[:-1] - before[base[holder]] < needed[holder]) | few[holder]
        keys.append(mix(sums ^ tag)[chosen])
        docs.append(holder[chosen])
        loose = segment >= exact[band[of]]
        at = base[of[loose]] + segment[loose]
        keys.append(mix((sums[at] - gram[loose]) ^ tag[at]))
        docs.append(of[loose])
    return np.concatenate(keys), np.concatenate(docs)


def sketch_bits(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Bits in the sketch of a set: a power of two, at least eight times the n-grams in which a similar set can differ."""
    wanted = 8 * most_differences(sizes + sizes * 100 // percent, percent)
    return np.maximum(SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(wanted, 1))).astype(np.int64))


def parity_sketches(grams: np.ndarray, doc: np.ndarray, sizes: np.ndarray, percent: int) -> list[bytes]:
    """One sketch per set. An n-gram flips one bit, so two sets differ in at least as many n-grams as bits."""
    bits = sketch_bits(sizes, percent)
    ends = np.cumsum(bits)
    flipped = (mix(grams ^ np.uint64(0x5BD1E995)) % bits[doc].astype(np.uint64)).astype(np.int64)
    odd = np.bincount((ends - bits)[doc] + flipped, minlength=int(bits.sum())) & 1
    packed = np.packbits(odd.astype(np.uint8)).tobytes()
    return [packed[end - n : end] for end, n in zip((ends // 8).tolist(), (bits // 8).tolist())]


def equal_length(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words. Laying a sketch's halves over each other gives the one of half the length."""
    width = min(map(len, sketches))
    if any(len(s) > width for s in sketches):
        sketches = [np.bitwise_xor.reduce(np.frombuffer(s, dtype=np.uint8).reshape(-1, width)).tobytes() for s in sketches]
    return np.frombuffer(b"".join(sketches), dtype=np.uint64).reshape(-1, width // 8)


def differing_bits(sketches: np.ndarray) -> np.ndarray:
    """The number of bits in which each pair of sketches differs."""
    if len(sketches) ** 2 * sketches.shape[1] <= 1 << 16:
        return np.bitwise_count(sketches[:, None] ^ sketches[None]).sum(axis=2, dtype=np.int64)
    differ = np.zeros((len(sketches), len(sketches)), dtype=np.int64)
    for word in sketches.T:
        differ += np.bitwise_count(word[:, None] ^ word[None, :])
    return differ


def _describe(documents: DataFrame, words: int, percent: int, bands: list[Band]) -> DataFrame:
    """Per row its set's size and fingerprint (``node``), and for the first of a task's equal sets the sketch and index keys."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", 1 << 20):
                grams, doc = shingles(data, offsets, words)
                sizes = np.bincount(doc, minlength=rows.num_rows)
                node = mix(_sums(doc, grams, rows.num_rows)).view(np.int64)
                first = np.array([not (n in seen or seen.add(n)) for n in node.tolist()], dtype=bool) & (sizes > 0)
                chosen, number = first[doc], np.cumsum(first) - 1
                key, holder = index_entries(grams[chosen], number[doc[chosen]], sizes[first], bands, percent)
                order = np.argsort(holder, kind="stable")
                cuts = np.searchsorted(holder[order], np.append(0, np.cumsum(first)))
                sketches = iter(parity_sketches(grams[chosen], number[doc[chosen]], sizes[first], percent))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"), pa.array(sizes, pa.int64()), pa.array(node),
                        pa.array([next(sketches) if new else None for new in first], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(key[order].view(np.int64))),
                    ],
                    names=["id", "size", "node", "sketch", "keys"],
                )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(scan, f"id {kind}, size long, node long, sketch binary, keys array<long>")


def _node_sets(documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and its whole set, read again from the text of each node's first document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", 1 << 20):
                grams, doc = shingles(data, offsets, words)
                cuts = np.searchsorted(doc, np.arange(rows.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(mix(_sums(doc, grams, rows.num_rows)).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(grams.view(np.int64))),
                    ],
                    names=["node", "grams"],
                )

    wanted = nodes.select(F.col("first").alias("wanted"))
    chosen = documents.join(wanted, documents["id"].eqNullSafe(wanted["wanted"]), "left_semi").select("text")
    return chosen.mapInArrow(scan, "node long, grams array<long>").join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def shared_buckets(entries: DataFrame, count: int) -> DataFrame:
    """The distinct (bucket, node) rows of buckets that hold two nodes or more, and a few of other buckets.

    Rows are dealt out in order, so one shuffle does and a large bucket spreads over many
    tasks. A row counts if a neighbour has the same bucket. The first and last row of a
    task always count, as their bucket may go on next door. ``count`` is the number of
    entries, from which that of the tasks follows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, node = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        counts = True  # for the row held back: it is the task's first, or shares its bucket with the one before
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, node = (np.concatenate([held, batch.column(c).to_numpy()]) for c, held in (("bucket", bucket), ("node", node)))
            new = np.append(True, (bucket[1:] != bucket[:-1]) | (node[1:] != node[:-1]))
            bucket, node = bucket[new], node[new]
            same = bucket[1:] == bucket[:-1]
            before = np.append(counts, same)
            sent = before[:-1] | same
            yield pa.RecordBatch.from_arrays([pa.array(bucket[:-1][sent]), pa.array(node[:-1][sent])], names=["bucket", "node"])
            counts, bucket, node = bool(before[-1]), bucket[-1:], node[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(node)], names=["bucket", "node"])

    return entries.repartitionByRange(count // TASK_ENTRIES + 1, "bucket", "node").sortWithinPartitions("bucket", "node").mapInArrow(scan, "bucket long, node long")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("grams").alias("of_b")), "b"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _candidates(dealt: DataFrame, percent: int, all_pairs: bool) -> DataFrame:
    """Pairs in a bucket whose sizes and sketches allow them to be similar.

    Without ``all_pairs``, only as many as are needed to connect the same nodes; with
    it, all of them between nodes of different ``component``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in groups(batches):
            node, low, high, side, size, component = (
                table.column(c).to_numpy() for c in ("node", "low", "high", "side", "size", "component")
            )
            sketch = table.column("sketch").to_pylist()
            found = []
            for start, end in zip(edges, edges[1:]):
                if end - start < 2 or all_pairs and (component[start:end] == component[start]).all():
                    continue
                span = slice(start, end)
                allowed = most_differences(size[span, None] + size[None, span], percent)
                close = (differing_bits(equal_length(sketch[span])) <= allowed) & comparable(side[span], low[start], high[start])
                np.fill_diagonal(close, False)
                if all_pairs:
                    a, b = np.nonzero(np.triu(close & (component[span, None] != component[None, span])))
                else:
                    a, b = spanning_forest(close)
                found.append((node[span][a], node[span][b]))
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return by_group(dealt).mapInArrow(compare, "a long, b long").distinct()


def join_similar(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, percent: int = 90) -> DataFrame:
    """One row per input row: ``id_col``, n_shingles and component_id.

    Two texts link if their sets of distinct ``words``-grams have a Jaccard similarity
    of at least ``percent`` hundredths. ``component_id`` is the smallest id that links
    reach, the row's own included. No link between different sets is missed: where a
    group of similar texts is already connected, its other links are not looked at.

    Texts with equal sets are one node, so thousands of copies cost as much as one. A
    null text or one without words has no n-grams and links with nothing. Repeated
    rows stay. An empty table gives an empty result. Other columns are ignored.
    N-grams and sets are told apart by 64-bit fingerprints.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scale = texts.agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).alias("longest")).first()
    bands = size_bands((scale["longest"] or 0) // 2 + 1, percent, scale["n"])
    steps = Steps(documents.sparkSession)
    described = steps.store("described", _describe(texts, words, percent, bands))
    entries = described.agg(F.sum(F.size("keys"))).first()[0] or 0
    members = steps.store("members", shared_buckets(described.select("node", F.explode("keys").alias("bucket")), entries))
    placed = described.where("size > 0").groupBy("node")
    nodes = steps.store("nodes", placed.agg(F.min("id").alias("first"), F.first("size").alias("size"), F.first("sketch", ignorenulls=True).alias("sketch")))
    rows = steps.store("rows", described.select("id", "size", "node"))
    steps.drop("described")
    dealt = deal_blocks(members).join(nodes.select("node", "size", "sketch"), "node")

    def links(name: str, pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = steps.store(f"{name}_sets", _node_sets(texts, nodes.join(ends, "node", "left_semi"), words))
        found = steps.store(f"{name}_links", _verify(pairs, sets, percent))
        steps.drop(f"{name}_sets")
        return found

    pairs = steps.store("pairs", _candidates(dealt.withColumn("component", F.lit(0).cast("long")), percent, all_pairs=False))
    first = links("first", pairs)
    component = connected_components(first)

    # Pairs between the parts found so far, which the first selection had no need of.
    known = dealt.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    others = steps.store("others", _candidates(known, percent, all_pairs=True).join(pairs, ["a", "b"], "left_anti"))
    more = links("more", others)
    component = connected_components(first.unionByName(more))
    steps.drop("members", "pairs", "others", "first_links", "more_links")

    placed = nodes.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = placed.join(smallest, "component").select("node", "component_id")
    return rows.where("size > 0").join(placed, "node").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    ).unionByName(
        rows.where("size = 0").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("id").alias("component_id"))
    )
