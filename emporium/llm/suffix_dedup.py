"""Removal of long passages that occur more than once, by prefix-free parsing.

A passage counts as repeated if a string of ``length`` bytes starts at two places of the
corpus. Ordering all suffixes would show this, as equal beginnings become neighbours,
but there are as many suffixes as bytes. Prefix-free parsing orders far fewer things:

1. A rolling hash picks triggers, so equal text is cut into equal phrases wherever it
   stands. All strings that start in a phrase share the text after its trigger, and
   a phrase whose trigger is followed by unique text can't begin a repeated string.
2. The dictionary holds each remaining phrase once, together with the parse that
   follows it as far as ``length`` bytes. A phrase found twice is repeated as a whole.
3. Only where different phrases run into the same text, at the edges of repeated
   passages, are single suffixes of the dictionary brought into order.

Both orders are by fingerprint instead of by letter. That brings suffixes with equal
beginnings together just the same, and lets Spark deal them out evenly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.llm.steps import Steps
from emporium.llm.textbytes import Fingerprints, owners, text_slices

MIN_REPEAT_BYTES = 400
# A trigger is a place whose next bytes have a hash that ends in so many zero bits: on
# average one in 64. Where none is near, the weaker condition holds, one in 16.
TRIGGER_BYTES, TRIGGER_BITS, WEAK_BITS = 16, 6, 4


def phrases(data: np.ndarray, offsets: np.ndarray, prints: Fingerprints, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of the strings that share an anchor, the anchor, and whether it is a trigger.

    Places are those in ``data``. A trigger close to a document's end, which no string
    has as its anchor, comes with a last start before the first.

    A string's anchor is the first trigger in its first three fifths, else the first weak
    trigger there, else its own start. It depends on the string alone, so equal strings
    have equal anchors wherever they stand. Every start of a string lies in one phrase.
    """
    reach = length * 3 // 5
    hashes = prints.rolling(TRIGGER_BYTES)
    doc_end = np.repeat(offsets[1:], np.diff(offsets))
    inside = np.arange(len(hashes)) + TRIGGER_BYTES <= doc_end[: len(hashes)]
    weak = np.flatnonzero((hashes & np.uint64((1 << WEAK_BITS) - 1) == 0) & inside)
    strong = weak[hashes[weak] & np.uint64((1 << TRIGGER_BITS) - 1) == 0]
    starts = np.repeat(offsets[:-1], np.diff(offsets))

    # Positions from which a whole string fits into the document.
    valid = np.arange(len(data)) + length <= doc_end
    before = np.concatenate(([-1], strong[:-1])) + 1
    first = np.maximum(np.maximum(before, strong - reach + 1), starts[strong])
    last = np.minimum(strong, doc_end[strong] - length)
    last = np.where(first <= last, last, first - 1)
    followed = strong + length - reach <= doc_end[strong]
    first, last, anchor = first[followed], last[followed], strong[followed]

    covered = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(covered, first, 1)
    np.subtract.at(covered, last + 1, 1)
    triggers = len(anchor)
    rest = np.flatnonzero(valid & (np.cumsum(covered[:-1]) == 0))
    if len(rest):
        following = np.append(weak, np.iinfo(np.int64).max // 2)[np.searchsorted(weak, rest)]
        own = np.where(following - rest < reach, following, rest)
        new = np.flatnonzero((np.diff(own, prepend=-1) != 0) | (np.diff(rest, prepend=-2) != 1))
        first = np.concatenate([first, rest[new]])
        last = np.concatenate([last, rest[np.append(new[1:], len(rest)) - 1]])
        anchor = np.concatenate([anchor, own[new]])
    order = np.argsort(first)
    return first[order], last[order], anchor[order], order < triggers


def merge_ranges(first: np.ndarray, last: np.ndarray, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Join ranges (both ends included) that overlap or leave fewer than ``gap`` + 1 places between them."""
    if not len(first):
        return first, last
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.append(True, first[1:] > reach[:-1] + 1 + gap))
    return first[new], reach[np.append(new[1:], len(first)) - 1]


def _cut(documents: DataFrame, length: int) -> DataFrame:
    """The dictionary entries of each run of texts.

    ``after`` is the fingerprint of the text that follows the anchor, common to all
    strings of the phrase, and ``phrase`` of everything that they cover. A phrase that
    occurs several times in the run comes once, with its ``copies``; rows without
    ``phrase`` are ranges of starts that are known to be repeated from that. An entry
    with no copies only shows that the text after a trigger occurs once more.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                prints = Fingerprints(data)
                first, last, anchor, _ = phrases(data, offsets, prints, length)
                if not len(first):
                    continue
                doc = owners(first, offsets)
                after = prints.of(anchor, anchor + length - length * 3 // 5)
                empty = last < first
                phrase = Fingerprints(data, 1).of(first, np.where(empty, first, last + length))
                order = np.lexsort((phrase, after))
                new = np.flatnonzero(np.append(True, (np.diff(after[order]) != 0) | (np.diff(phrase[order]) != 0)))
                copies = np.diff(np.append(new, len(order)))
                shown = order[new]
                known = order[np.repeat(copies > 1, copies) & ~empty[order]]
                copies[empty[shown]] = 0
                low, high = merge_ranges(first[known] + doc[known], last[known] + doc[known])  # keeps documents apart
                of = owners(low, offsets + np.arange(len(offsets)))
                text = rows.column("text_id").to_numpy()
                none = np.zeros(len(low), dtype=np.int64)
                columns = {
                    "after": np.concatenate([after[shown].view(np.int64), none]),
                    "phrase": pa.array(np.concatenate([phrase[shown].view(np.int64), none]), mask=np.arange(len(shown) + len(low)) >= len(shown)),
                    "text_id": np.concatenate([text[doc[shown]], text[of]]),
                    "first": np.concatenate([first[shown] - offsets[doc[shown]], low - of - offsets[of]]),
                    "last": np.concatenate([last[shown] - offsets[doc[shown]], high - of - offsets[of]]),
                    "copies": np.concatenate([copies, none]),
                }
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))

    return documents.mapInArrow(scan, "after long, phrase long, text_id long, first long, last long, copies long")


# What is known of a range of starts.
REPEATED, UNKNOWN, EXAMPLE = 0, 1, 2


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Single suffixes where phrases don't decide: fingerprint of their first ``length`` bytes, text and start.

    ``ranges`` says what is known of a text's starts. Suffixes of UNKNOWN ranges are
    in question. Those of an EXAMPLE are repeated and only serve as partners. A
    string over an anchor whose following text is unique is unique itself and left out.
    """
    shared = length - length * 3 // 5

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                prints = Fingerprints(data)
                ranges = rows.column("ranges")
                of = np.repeat(np.arange(rows.num_rows), ranges.value_lengths().to_numpy())
                first, last, kind = (c.to_numpy(zero_copy_only=False) for c in ranges.flatten().flatten())
                first, last = first + offsets[of], last + offsets[of]
                marks = np.zeros((2, len(data) + 1), dtype=np.int32)
                for mark, chosen in zip(marks, (kind >= 0, kind != REPEATED)):
                    np.add.at(mark, first[chosen], 1)
                    np.add.at(mark, last[chosen] + 1, -1)
                    np.cumsum(mark, out=mark)
                start, end, anchor, trigger = phrases(data, offsets, prints, length)
                unique = np.sort(anchor[trigger & (start <= end) & (marks[0][start] == 0)])
                place = np.flatnonzero(marks[1][:-1])
                next_unique = np.append(unique, np.iinfo(np.int64).max // 2)[np.searchsorted(unique, place)]
                place = place[next_unique + shared > place + length]
                doc = owners(place, offsets)
                asked = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(asked, first[kind == UNKNOWN], 1)
                np.add.at(asked, last[kind == UNKNOWN] + 1, -1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(prints.of(place, place + length).view(np.int64)), pa.array(rows.column("text_id").to_numpy()[doc]),
                        pa.array(place - offsets[doc]), pa.array(np.cumsum(asked)[place] > 0),
                    ],
                    names=["suffix", "text_id", "first", "asked"],
                )

    return texts.mapInArrow(scan, "suffix long, text_id long, first long, asked boolean")


def _one_of_each(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The distinct texts whose ids are in ``chosen``, with its columns.

    Copies are dropped before the join, so each task that reads a text sends it on once.
    After it, all copies of a frequent text would meet in one task.
    """
    return texts.dropDuplicates(["text_id"]).join(chosen, "text_id")


def repeated_starts(texts: DataFrame, steps: Steps, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Per text with repeated strings: ``text_id`` and ``ranges`` of the places where they start.

    ``texts`` has text_id and text, and equal texts have equal ids.
    """
    entries = steps.store("phrases", _cut(texts, length))
    phrase = entries.where("phrase is not null")
    common = phrase.groupBy("after").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1").select("after")
    common = steps.store("common", phrase.where("copies > 0").join(common, "after"))
    dictionary = common.groupBy("after", "phrase").agg(
        F.sum("copies").alias("total"), F.min(F.struct("text_id", "first")).alias("example")
    )
    # A phrase needs its suffixes compared only if another one is followed by the same text.
    mixed = common.groupBy("after").agg((F.min("phrase") < F.max("phrase")).alias("mixed"))
    is_example = F.col("mixed") & (F.col("example") == F.struct("text_id", "first"))
    kind = F.when(F.col("total") == 1, UNKNOWN).when(is_example, EXAMPLE).otherwise(REPEATED)
    judged = common.join(dictionary.join(mixed, "after"), ["after", "phrase"]).select("text_id", "first", "last", kind.alias("kind"))
    found = entries.where("phrase is null").select("text_id", "first", "last", F.lit(REPEATED).alias("kind"))
    ranges = found.unionByName(judged).groupBy("text_id").agg(F.collect_set(F.struct("first", "last", "kind")).alias("ranges"))
    known = steps.store("known", ranges)
    steps.drop("phrases", "common")

    asked = known.where(F.exists("ranges", lambda r: r["kind"] != REPEATED))
    suffixes = steps.store("suffixes", _suffixes(_one_of_each(texts, asked), length))
    found = suffixes.groupBy("suffix").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("suffix")
    single = suffixes.where("asked").join(found, "suffix").select("text_id", F.struct("first", F.col("first").alias("last")).alias("range"))
    single = single.groupBy("text_id").agg(F.collect_set("range").alias("single"))
    sure = F.transform(F.filter("ranges", lambda r: r["kind"] != UNKNOWN), lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last")))
    none = F.array().cast("array<struct<first:bigint,last:bigint>>")
    ranges = known.join(single, "text_id", "left").select("text_id", F.concat(sure, F.coalesce("single", none)).alias("ranges"))
    starts = steps.store("starts", ranges.where("size(ranges) > 0"))
    steps.drop("known", "suffixes")
    return starts


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = MIN_REPEAT_BYTES,
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``id_col``, n_bytes, n_removed, n_spans, kept_sha256, kept_text and carried.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere, in
    the same or in another document, is removed; all copies go. Strings lie within
    one document, and texts are taken as UTF-8. ``n_spans`` counts the removed runs and
    ``kept_sha256`` is the digest of the bytes that are left, joined. ``kept_text`` is
    the same as text, without characters that were cut through. ``carried`` is a struct
    of the columns named in ``carry``, unchanged (null if there are none).

    A null text counts as empty. Repeated rows are copies of each other, so all their
    text goes if it is long enough. An empty table gives an empty result. Other
    columns are ignored. Texts and strings are told apart by 64-bit fingerprints.
    """
    if not 100 <= length <= 1 << 16:
        raise ValueError("length must be from 100 to 65536 bytes")
    rows = documents.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
        (F.struct(*carry) if carry else F.lit(None).cast("string")).alias("carried"),
    ).withColumn("text_id", F.xxhash64("text"))
    starts = repeated_starts(rows.select("text_id", "text"), Steps(documents.sparkSession), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                raw = text.as_buffer().to_pybytes()
                pieces, removed = [raw], 0
                if ranges.is_valid:
                    first, last = (c.to_numpy() for c in ranges.values.flatten())
                    first, last = merge_ranges(first, last + length - 1)
                    edges = [0, *np.stack([first, last + 1], axis=1).ravel().tolist(), len(raw)]
                    pieces, removed = [raw[a:b] for a, b in zip(edges[::2], edges[1::2])], len(first)
                left = sum(map(len, pieces))
                out.append((
                    len(raw), len(raw) - left, removed, hashlib.sha256(b"".join(pieces)).hexdigest(),
                    "".join(piece.decode("utf-8", "ignore") for piece in pieces),
                ))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), _CUT)] if out else [pa.array([], t) for t in _CUT]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *columns, batch.column("carried")],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", "carried"],
            )

    found = rows.join(starts, "text_id", "left").select("id", "text", "ranges", "carried")
    results = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField(n, StringType()) for n in ("kept_sha256", "kept_text")]
    return found.mapInArrow(cut, StructType([rows.schema["id"], *results, rows.schema["carried"]])).withColumnRenamed("id", id_col)


_CUT = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
