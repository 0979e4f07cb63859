"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on toxic text. Toxic text is
mostly ordinary words too, so its dictionary holds the ordinary one and the words that set
toxic text apart. A text is cut into windows of a few words, and each is compressed with both.
Where the toxic dictionary saves bytes, the window holds something toxic. Thresholds on the
savings, calibrated on labelled texts that the dictionaries have not seen, turn them into a
probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts used for each class, at most, and the longest one used. Training looks at no others.
EXAMPLES, EXAMPLE_BYTES = 1500, 1 << 15
# A window ends at the first space after so many bytes, or after four times as many without one.
WINDOW_BYTES = 64
# Sizes of the ordinary dictionary and of what the toxic one adds.
ORDINARY_BYTES, TOXIC_BYTES = 16 << 10, 8 << 10
# Lengths of the word parts that are compared between the classes, and how many standard errors more of the toxic texts must hold one.
PART_CHARS, PART_EXCESS = (5, 6, 7), 6.0
_NO_LETTERS = re.compile(r"[\W\d_]+")
# A window counts towards each threshold that its saved bytes reach.
SAVED_BYTES = (1, 2, 3, 4, 5)
# Small tables suit windows of a few bytes.
_ZSTD = {
    "window_log": 15, "hash_log": 14, "chain_log": 15, "search_log": 5, "min_match": 4, "target_length": 32,
    "strategy": zstandard.STRATEGY_BTLAZY2, "write_content_size": False, "write_checksum": False, "write_dict_id": False,
}


class Model(NamedTuple):
    """The ordinary dictionary, what the toxic one adds, and the weights of a text's traits (the last one is the constant)."""

    ordinary: bytes
    telling: bytes
    weights: list[float]


def windows(text: str) -> list[bytes]:
    """A text in lower case, cut into windows."""
    raw, start, found = text.lower().encode(), 0, []
    while start < len(raw):
        end = raw.find(b" ", start + WINDOW_BYTES, start + 4 * WINDOW_BYTES)
        end = min(start + 4 * WINDOW_BYTES, len(raw)) if end < 0 else end
        found.append(raw[start : end + 1])  # with the spaces on both sides
        start = end
    return found


@lru_cache(maxsize=1 << 16)
def _parts(word: str) -> frozenset[str]:
    padded = f" {word} "
    return frozenset(padded[i : i + n] for n in PART_CHARS for i in range(len(padded) - n + 1))


def telling_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words of toxic texts, once per text, that no ordinary text has and that hold a part typical of toxic texts."""
    toxic, ordinary = ([_NO_LETTERS.sub(" ", text.lower()) for text in texts] for texts in (toxic, ordinary))
    holding, words = (Counter(), Counter()), (Counter(), Counter())
    for texts, parts_of, words_of in zip((toxic, ordinary), holding, words):
        for text in texts:
            distinct = set(text.split())
            words_of.update(distinct)
            parts_of.update(set().union(*map(_parts, distinct)))
    n, m = len(toxic), len(ordinary)
    typical = set()
    for part, a in holding[0].items():
        b = holding[1][part]
        share = (a + b) / (n + m)
        if a / n - b / m > PART_EXCESS * (share * (1 - share) * (1 / n + 1 / m)) ** 0.5:
            typical.add(part)
    return sorted(w for w, times in words[0].items() if not words[1][w] and _parts(w) & typical for _ in range(times))


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """The dictionary of ordinary text, and the words that the toxic one adds, the commonest last (matches there cost least)."""
    common = [w for text in ordinary for w in windows(text)[:30]]
    try:
        base = zstandard.train_dictionary(ORDINARY_BYTES, common).as_bytes()
    except zstandard.ZstdError:  # too little text
        base = b"".join(common)[:ORDINARY_BYTES]
    times = Counter(telling_words(toxic, ordinary))
    telling = b"".join(f" {word} ".encode() for word in sorted(times, key=lambda w: (times[w], w)))
    return base, telling[-TOXIC_BYTES:]


class Compressors:
    """Measures windows with the ordinary and with the toxic dictionary."""

    def __init__(self, ordinary: bytes, telling: bytes):
        parameters = zstandard.ZstdCompressionParameters(**_ZSTD)

        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            known = zstandard.ZstdCompressionDict(content.ljust(8, b"\0"))  # the shortest that zstandard takes
            known.precompute_compress(compression_params=parameters)
            return zstandard.ZstdCompressor(dict_data=known, compression_params=parameters)

        # Zeros instead of the telling words keep all distances equal, so ordinary matches cost the same in both.
        self._ordinary, self._toxic = compressor(ordinary + bytes(len(telling))), compressor(ordinary + telling)

    def traits(self, text: str) -> np.ndarray:
        """Shares of windows that reach each threshold, the mean saving, a measure of their number, and 1."""
        ordinary, toxic = self._ordinary.compress, self._toxic.compress
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows(text)] or [0])
        shares = [np.mean(saved >= k) for k in SAVED_BYTES]
        return np.array([*np.sqrt(shares), saved.mean(), np.log1p((saved >= 2).sum()), 1.0])


def _fit_weights(traits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight pull towards zero, by Newton's method; 0.5 is where precision and recall balance best."""
    w, pull = np.zeros(traits.shape[1]), np.full(traits.shape[1], 1.0)
    pull[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(traits @ w, -30, 30)))
        slope = traits.T @ (weight * (toxic - p)) - pull * w
        w = w + np.linalg.solve((traits.T * (weight * p * (1 - p))) @ traits + np.diag(pull), slope)
    logit = traits @ w
    order = np.argsort(-logit, kind="stable")
    caught = np.cumsum((weight * toxic)[order])
    f1 = 2 * caught / (np.cumsum(weight[order]) + (weight * toxic).sum())
    best = int(np.argmax(f1))
    w[-1] -= (logit[order[best]] + logit[order[min(best + 1, len(order) - 1)]]) / 2
    return w


def fit_model(toxic: list[str], ordinary: list[str], toxic_share: float) -> Model:
    """Train on texts of both classes; ``toxic_share`` is the share of toxic ones among all labelled texts.

    Weights are calibrated on every other text of a class with dictionaries of the rest;
    the final dictionaries are of all texts. With fewer than four texts in a class, every
    text scores ``toxic_share``.
    """
    if min(len(toxic), len(ordinary)) < 4:
        odds = np.log((toxic_share + 1e-6) / (1 - toxic_share + 1e-6))
        return Model(b"", b"", [0.0] * (len(SAVED_BYTES) + 2) + [float(odds)])
    measures = [Compressors(*train_dictionaries(toxic[i::2], ordinary[i::2])) for i in (0, 1)]
    unseen = [(measures[1 - i % 2].traits(text), label) for texts, label in ((toxic, 1.0), (ordinary, 0.0)) for i, text in enumerate(texts)]
    traits, label = np.array([t for t, _ in unseen]), np.array([c for _, c in unseen])
    weight = np.where(label == 1, toxic_share / label.mean(), (1 - toxic_share) / (1 - label.mean()))
    return Model(*train_dictionaries(toxic, ordinary), _fit_weights(traits, label, weight).tolist())


def learn_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   examples: int = EXAMPLES) -> Model:
    """Train on labelled documents: at most ``examples`` of each class, drawn by a hash of the id.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 not; rows with null are left
    out). Null texts and those of over 32 KiB train nothing.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [known.where(F.col("label") == c).orderBy(F.xxhash64(id_col), id_col).limit(examples) for c in (0, 1)]
    texts = documents.select(id_col, F.col(text_col).alias("text")).where(F.octet_length("text") <= EXAMPLE_BYTES)
    # At most two times ``examples`` rows are broadcast and collected.
    rows = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), id_col).select(id_col, "label", "text").collect()
    rows.sort(key=lambda r: (str(r[0]), r["text"]))
    of = lambda c: [r["text"] for r in rows if r["label"] == c]
    return fit_model(of(1), of(0), counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(documents: DataFrame, model: Model, text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: the columns in ``keep``, score (0 to 1) and predicted (1 if score is at least 0.5).

    The text alone decides. A null or empty text has one empty window and gets the score
    of a text without any toxic trait. Long texts are read whole. Repeated rows stay; an
    empty table gives an empty result.
    """
    columns = documents.select(F.struct(*[c.alias(n) for n, c in (keep or {}).items()] or [F.lit(None).alias("none")]).alias("kept"),
                               F.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, weights = Compressors(model.ordinary, model.telling), np.array(model.weights)
        for batch in batches:
            logit = np.array([measure.traits(t or "") @ weights for t in batch.column("text").to_pylist()], dtype=float)
            score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(score, pa.float64())], names=["kept", "score"])

    kind = columns.schema["kept"].dataType.simpleString()
    scored = columns.mapInArrow(scan, f"kept {kind}, score double")
    return scored.select(*[F.col(f"kept.`{n}`").alias(n) for n in keep or {}], "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
