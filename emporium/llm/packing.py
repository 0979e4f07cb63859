"""Best-fit packing of tokenised documents into training sequences, with certified bin counts.

Documents are dealt over partitions, and each partition packs its own by best-fit
decreasing. A lower bound from dual-feasible functions tells whether any packing
of the same documents could take fewer sequences. If not, the partition is done.
Otherwise it keeps its full sequences, and the documents of those with gaps are
dealt out anew over fewer partitions, where they meet others that may fill the gaps.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.bpe import WORDS, ByteBpe, read_tokenizer
from emporium.llm.textbytes import text_slices
from emporium.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Documents that one task packs together, and how often those in gaps are dealt anew.
PARTITION_DOCUMENTS = 100_000
MAX_ROUNDS = 6


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> Callable[[str], np.ndarray]:
    """Gives a text's token ids, by the faster of the two encoders wherever it can.

    It merges by token id, so ids have to follow the order of the merges. It gives up on
    about a million white-space characters in a row; such texts go to the other one.
    """
    bpe, model = ByteBpe(content), json.loads(content)["model"]
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if made != sorted(made) or made[0] <= max(bpe.byte_ids):
        raise ValueError("token ids must be in the order of the merges")
    ranks = {token: i for i, token in enumerate(bpe.token_bytes) if i not in bpe.special.values()}
    pattern = WORDS.pattern.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    fast = tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens=bpe.special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            ids = bpe.encode([text])[0]
            bpe.forget()  # its words are as long as the text
            return ids

    return encode


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Tokenise each whole text, end it with ``END_OF_TEXT`` and cut what exceeds ``capacity``.

    One row per piece: id, piece, start, length and the CRC-32 of its ids as unsigned
    32-bit little-endian numbers. Only the first piece may be shorter than ``capacity``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text"):
                pieces = []
                for doc, text in zip(*(c.to_pylist() for c in rows.columns)):
                    ids = np.append(encode(text or ""), END_OF_TEXT).astype("<u4")
                    first = len(ids) % capacity or capacity
                    edges = [0, *range(first, len(ids) + 1, capacity)]
                    pieces += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                columns = list(zip(*pieces))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], rows.column(0).type), pa.array(columns[1], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[2:])],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    kind = documents.schema[id_col].dataType.simpleString()
    columns = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs.

    A dual-feasible function maps lengths so that what fits into a bin still does;
    the mapped total over the capacity is then a bound. Two families are tried: one
    rounds lengths above ``capacity - k`` up to a whole bin and drops those below
    ``k``, the other rounds down to multiples of a fraction of the bin.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * size)
    k = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - k]
    dropped = np.where(k > 0, total[k - 1], 0)
    bound = int(np.max(whole - (dropped - total[capacity - k]) // capacity))
    for parts in range(1, 21):
        scaled = (parts + 1) * size
        mapped = np.where(scaled % capacity == 0, size * parts, scaled // capacity * capacity)
        bound = max(bound, -(-int(counts @ mapped) // (parts * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and how full each bin is.

    The open bins are kept by their gap. A bit set of the gaps in use gives the
    smallest one that still takes an item.
    """
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if left := gap - length:
            by_gap[left].append(chosen)
            gaps |= 1 << left
    return bins, offsets, np.bincount(bins, weights=lengths, minlength=opened).astype(np.int64)


def _packer(turn: int, last: bool, capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition; ``done`` marks the documents that stay where they are."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("item")
        lengths = part["length"].to_numpy()
        bins, offsets, filled = best_fit(lengths, capacity)
        certified = last or len(filled) == fewest_bins(lengths, capacity)
        return pd.DataFrame({
            "item": part["item"],
            "length": lengths,
            "offset": offsets,
            # Numbers of turns, partitions and bins side by side, below the sign bit.
            "sequence_id": (turn << 59) + (part["part"].to_numpy().astype(np.int64) << 25) + bins,
            "done": certified | (filled[bins] == capacity),
        })

    return pack


def _pack_pool(pool: DataFrame, items: int, capacity: int, per_partition: int, rounds: int) -> list[DataFrame]:
    """Pack ``pool`` (item, length); returns frames of item, sequence_id and offset that together hold every item."""
    packed = []
    for turn in range(1, rounds + 1):
        partitions = max(1, -(-items // per_partition))
        last = partitions == 1 or turn == rounds

        dealt = pool.withColumn("part", F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(partitions)))
        result = cut_lineage(dealt.groupBy("part").applyInPandas(_packer(turn, last, capacity), "item long, length long, offset long, sequence_id long, done boolean"))
        packed.append(result.where("done").select("item", "sequence_id", "offset"))
        if last:
            break
        pool = result.where("not done").select("item", "length")
        items = pool.count()
        if not items:
            break
    return packed


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text", per_partition: int = PARTITION_DOCUMENTS, rounds: int = MAX_ROUNDS) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id and
    offset. Documents longer than ``capacity`` are cut (see ``cut_documents``); their
    full pieces are sequences of their own. The pieces of a sequence follow each other
    without gaps.

    A null or empty text is a document of one token, its end. Repeated rows are
    packed as often as they occur. An empty table gives an empty result. Other
    columns are ignored.
    """
    pieces = cut_lineage(
        cut_documents(documents, tokenizer_file, capacity, id_col, text_col).withColumn("item", F.monotonically_increasing_id())
    )
    full = pieces.where(F.col("length") == capacity).select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pool = pieces.where(F.col("length") < capacity).select("item", "length")
    placed = full
    for packed in _pack_pool(pool, pool.count(), capacity, per_partition, rounds):
        placed = placed.unionByName(packed)
    return pieces.join(placed, "item").select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
