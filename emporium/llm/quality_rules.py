"""Quality filtering by weak supervision.

Hand-written rules each vote good, bad or abstain on a document. Nobody says how
reliable a rule is: expectation-maximisation estimates that from how the rules
agree over the whole corpus. A document's posterior probability of being good
then replaces the usual demand that it pass every rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emporium.llm.textbytes import (
    WORD_BYTES, Fingerprints, byte_set, count_within, mix, owners, runs, text_slices,
)
from emporium.session import cut_lineage

SYMBOLS = byte_set(*b"#*$%&|<>")
LETTERS = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
SENTENCE_ENDS = byte_set(*b".!?:\"'")
WINDOW = 8

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines",
            "n_symbol_words", "word_bytes", "letter_bytes")


def _repeats(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: does it equal another key of its document, and does it equal an earlier one."""
    key = keys ^ mix(docs.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    earlier, shared = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    earlier[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return shared, earlier


def text_features(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``FEATURES`` of each document; ``data`` and ``offsets`` as from ``text_slices``."""
    docs = len(offsets) - 1
    inside = WORD_BYTES[data]
    prints = Fingerprints(data)
    start, end = runs(inside, offsets)
    owner = owners(start, offsets)
    symbols = np.concatenate(([0], np.cumsum(SYMBOLS[data])))

    repeated = np.zeros(len(start) + 1, dtype=np.int64)
    if len(start) >= WINDOW:
        words = Fingerprints(prints.of(start, end))
        first = np.flatnonzero(owner[: len(start) - WINDOW + 1] == owner[WINDOW - 1 :])
        shared, _ = _repeats(words.of(first, first + WINDOW), owner[first])
        np.add.at(repeated, first[shared], 1)
        np.add.at(repeated, first[shared] + WINDOW, -1)
    in_repeat = np.cumsum(repeated)[:-1] > 0

    line_start, line_end = runs(data != ord("\n"), offsets)
    word_bytes = np.concatenate(([0], np.cumsum(inside)))
    full = word_bytes[line_end] > word_bytes[line_start]
    line_start, line_end = line_start[full], line_end[full]
    line_owner = owners(line_start, offsets)
    _, earlier = _repeats(prints.of(line_start, line_end), line_owner)

    per_doc = lambda which: np.bincount(which, minlength=docs)
    return {
        "n_words": per_doc(owner),
        "word_chars": count_within(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": count_within(SYMBOLS[data], offsets),
        "n_dup_lines": per_doc(line_owner[earlier]),
        "n_repeat_words": per_doc(owner[in_repeat]),
        "n_lines": per_doc(line_owner),
        "n_ended_lines": per_doc(line_owner[SENTENCE_ENDS[data[line_end - 1]]]) if len(line_end) else per_doc(line_owner),
        "n_symbol_words": per_doc(owner[symbols[end] > symbols[start]]),
        "word_bytes": count_within(inside, offsets),
        "letter_bytes": count_within(LETTERS[data], offsets),
    }


def measure(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The ``FEATURES`` of each row's whole text (null: an empty text) and ``row``, a struct of its columns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                found = text_features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("row"), *(pa.array(found[f], pa.int64()) for f in FEATURES)], names=["row", *FEATURES]
                )

    columns = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = StructType([columns.schema["row"], *(StructField(f, LongType()) for f in FEATURES)])
    return columns.mapInArrow(scan, schema)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote over the ``FEATURES``: 0 abstains, 1 good, 2 bad.

    Three rules look for text drowned in symbols from different sides and can also
    vouch for a text. The others know one defect each and abstain where they don't see it.
    """
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    enough = F.col("n_words") >= 20
    vote = lambda bad, good=F.lit(False): F.when(bad, F.lit(2)).when(enough & good, F.lit(1)).otherwise(F.lit(0))
    return {
        "symbols": vote(share("n_symbols", "n_words") > 0.1, share("n_symbols", "n_words") <= 0.02),
        "symbol_words": vote(share("n_symbol_words", "n_words") > 0.1, share("n_symbol_words", "n_words") <= 0.02),
        "letters": vote(share("letter_bytes", "word_bytes") < 0.8, share("letter_bytes", "word_bytes") >= 0.9),
        "length": vote(~enough),
        "word_length": vote(~share("word_chars", "n_words").between(2.0, 14.0)),
        "line_repeats": vote(share("n_dup_lines", "n_lines") > 0.3),
        "phrase_repeats": vote(share("n_repeat_words", "n_words") > 0.2),
        "sentence_ends": vote((F.col("n_lines") >= 4) & (share("n_ended_lines", "n_lines") < 0.2)),
    }


def fit_votes(patterns: np.ndarray, weights: np.ndarray, prior: float = 0.9, accuracy: float = 0.8,
              steps: int = 200, tolerance: float = 1e-7) -> tuple[np.ndarray, float, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns.

    ``patterns`` is one row of votes per pattern and ``weights`` how many documents
    cast it. Returns each pattern's posterior probability of good, the share of
    good documents, and per rule the accuracy of its votes on good and on bad
    documents. A rule's accuracy stays above one half on either side: its author
    is trusted to have told good from bad, which also tells the two classes apart.
    """
    good, bad = patterns == 1, patterns == 2
    right = np.full((2, patterns.shape[1]), accuracy)
    posterior = np.zeros(len(patterns))
    for _ in range(steps):
        like_good = np.log(prior) + good @ np.log(right[0]) + bad @ np.log(1 - right[0])
        like_bad = np.log(1 - prior) + bad @ np.log(right[1]) + good @ np.log(1 - right[1])
        before, posterior = posterior, 1 / (1 + np.exp(np.clip(like_bad - like_good, -500, 500)))
        on_good, on_bad = weights * posterior, weights * (1 - posterior)
        # One imagined right and wrong vote each keep a rule that hardly votes from being certain.
        right = np.stack([
            (on_good @ good + 4) / (on_good @ (good | bad) + 5),
            (on_bad @ bad + 4) / (on_bad @ (good | bad) + 5),
        ]).clip(0.55, 0.999)
        prior = float(np.clip(on_good.sum() / max(weights.sum(), 1), 0.01, 0.99))
        if np.abs(posterior - before).max(initial=0) < tolerance:
            break
    return posterior, prior, right


def _pattern() -> Column:
    """All votes on a document as one number, a digit to base 3 each."""
    return sum((vote * 3**i for i, vote in enumerate(rule_votes().values())), F.lit(0)).cast("int")


def _posteriors(measured: DataFrame) -> DataFrame:
    """The posterior probability of good for each pattern of votes that occurs.

    Only the patterns' counts reach the driver: at most three to the power of the
    number of rules, whatever the size of the corpus.
    """
    counts = measured.groupBy(_pattern().alias("pattern")).count().collect()
    codes = np.array([r["pattern"] for r in counts], dtype=np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(rule_votes())) % 3
    posterior, _, _ = fit_votes(patterns, np.array([r["count"] for r in counts], dtype=np.float64))
    rows = [(int(c), float(p)) for c, p in zip(codes, posterior)]
    return measured.sparkSession.createDataFrame(rows, "pattern int, posterior double")


def _decide(measured: DataFrame, posteriors: DataFrame, min_words: int, max_repeat_percent: int, min_posterior: float) -> DataFrame:
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = measured.withColumn("pattern", _pattern()).join(F.broadcast(posteriors), "pattern")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("posterior") >= min_posterior))


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 20, max_repeat_percent: int = 30, min_posterior: float = 0.5) -> DataFrame:
    """One row per input row: ``id_col``, the ``FEATURES``, base_failed, posterior and kept.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of them in repeated 8-word windows. Other rows are kept if
    their posterior probability of being good reaches ``min_posterior``.

    A null or empty text has no words and fails. Repeated rows are judged alike, one
    by one. An empty table gives an empty result. Other columns are ignored.
    """
    columns = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    measured = cut_lineage(measure(columns).select("row.id", *FEATURES))
    judged = _decide(measured, _posteriors(measured), min_words, max_repeat_percent, min_posterior)
    return judged.select(F.col("id").alias(id_col), *FEATURES, "base_failed", "kept", "posterior")


def keep_good(documents: DataFrame, text_col: str = "text", min_words: int = 20, max_repeat_percent: int = 30,
              min_posterior: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that ``judge_quality`` keeps, with all their columns.

    The texts are measured twice, once to learn how reliable the rules are and once to
    decide, which spares a join of all texts with their verdicts.
    """
    posteriors = _posteriors(measure(documents.select(F.col(text_col).alias("text"))).select(*FEATURES))
    return _decide(measure(documents, text_col), posteriors, min_words, max_repeat_percent, min_posterior).where("kept").select("row.*")
