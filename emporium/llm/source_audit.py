"""How far the word use of a language's sources diverges, and by which terms.

Each source gives every term a share, smoothed so that unseen terms count a little. The
divergence of two sources sums the squared difference of their shares over the sum. It
depends on the two count levels alone, so a block of terms becomes indicator columns, one
for each source and level. Their product with their own transpose says how many terms have
each pair of levels: the joint tables, whose cells are priced once. Blocks of terms and
blocks of sources keep every product small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.steps import Steps
from emporium.llm.textbytes import LOWER, Fingerprints, byte_set, owners, runs, text_slices

# Terms are runs of letters and of anything outside ASCII.
TERM_BYTES = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
# A language keeps the terms that at least so many of its documents hold.
MIN_DOCUMENTS = 10
# Shares are whole numbers of this part. Each count is raised by the smoothing.
UNIT, SMOOTHING = 1_000_000_000, 2
# Terms and sources in a block, about.
BLOCK_TERMS, BLOCK_SOURCES = 512, 16
TOP_TERMS = 10


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it), summed over the corpus."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", 8 << 20):
                lower = LOWER[data]
                start, end = runs(TERM_BYTES[lower], offsets)
                group = rows.column("lang_source").dictionary_encode()
                doc = owners(start, offsets)
                word, of = Fingerprints(lower).of(start, end), group.indices.to_numpy()[doc]
                order = np.lexsort((doc, word, of))
                word, of, doc = word[order], of[order], doc[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (word[1:] != word[:-1]) | (of[1:] != of[:-1])
                new_doc = new.copy()
                new_doc[1:] |= doc[1:] != doc[:-1]
                first = np.flatnonzero(new)
                raw, at = lower.tobytes(), order[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        group.dictionary.take(pa.array(of[first])),
                        pa.array([raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())], pa.binary()).cast(pa.string()),
                        pa.array(np.diff(np.append(first, len(order)))),
                        pa.array(np.add.reduceat(new_doc.astype(np.int64), first) if len(first) else np.zeros(0, dtype=np.int64)),
                    ],
                    names=["lang_source", "term", "n", "docs"],
                )

    # One string for both names: its length says where the first one ends.
    key = F.concat_ws(":", F.length("lang"), F.concat("lang", "source"))
    found = documents.select(key.alias("lang_source"), "text").mapInArrow(scan, "lang_source string, term string, n long, docs long")
    counts = found.groupBy("lang_source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    length = F.substring_index("lang_source", ":", 1)
    names = F.expr("substring(lang_source, instr(lang_source, ':') + 1)")
    return counts.select(
        F.substring(names, F.lit(1), length.cast("int")).alias("lang"), F.substring(names, length.cast("int") + 1, F.length(names)).alias("source"),
        "term", "n", "docs",
    )


def share(count: Column, tokens: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (count + SMOOTHING) / (tokens + SMOOTHING * terms))``, exact."""
    whole = lambda c: c.cast("decimal(20,0)")
    top = (whole(count + SMOOTHING) * F.lit(UNIT).cast("decimal(10,0)")).cast("decimal(38,0)")
    below = whole(tokens + SMOOTHING * terms).cast("decimal(38,0)")
    return 1 + F.call_function("div", top, below)


def divergence(p, q):
    """What two shares add to the divergence: for numpy arrays of whole numbers."""
    return (p - q) ** 2 // (p + q)


_PRICED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("other", pa.string()), ("value", pa.int64())])


def _joint_tables(rows: pa.Table) -> pa.Table:
    """The divergence of each pair of sources over one block of terms.

    Rows without a term give a source's share of unseen terms, rows without a source name a term.
    """
    block = rows.to_pandas()
    own = block[block["term"].isna()].drop_duplicates("source").sort_values(["own", "source"])
    sources, terms = pd.Index(own["source"]), pd.Index(block["term"].dropna().unique())
    if len(sources) < 2:
        return _PRICED.empty_table()
    shares = np.tile(own["share"].to_numpy(dtype=np.int64), (len(terms), 1))
    seen = block[block["term"].notna() & block["source"].notna()]
    shares[terms.get_indexer(seen["term"]), sources.get_indexer(seen["source"])] = seen["share"]

    # Indicator columns: one per source and level. Whole numbers this small are exact in single precision.
    levels, columns = zip(*(np.unique(s, return_inverse=True) for s in shares.T))
    width = np.array([len(v) for v in levels])
    begin, level = np.cumsum(width) - width, np.concatenate(levels)
    one_hot = np.zeros((len(terms), len(level)), dtype=np.float32)
    for b, column in zip(begin, columns):
        one_hot[np.arange(len(terms)), b + column] = 1
    side, found = own["own"].to_numpy(), []
    for i in range(len(sources) - 1):
        later = begin[i] + width[i]
        a, b = np.nonzero(joint := one_hot[:, begin[i] : later].T @ one_hot[:, later:])
        priced = joint[a, b].astype(np.int64) * divergence(levels[i][a], level[later + b])
        other = np.searchsorted(begin, later + b, side="right") - 1
        value = np.zeros(len(sources), dtype=np.int64)
        np.add.at(value, other, priced)
        # A group of two source blocks compares only between them.
        partners = [j for j in range(i + 1, len(sources)) if block["low"].iat[0] == block["high"].iat[0] or side[i] != side[j]]
        found += [{"lang": block["lang"].iat[0], "source": sources[i], "other": sources[j], "value": int(value[j])} for j in partners]
    return pa.Table.from_pylist(found, schema=_PRICED)


def _source_pairs(kept: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``other``, ``value``: each pair of sources once, if its language keeps any term."""
    term_blocks, source_blocks = F.ceil(F.col("kept_terms") / BLOCK_TERMS).cast("int"), F.ceil(F.col("sources") / BLOCK_SOURCES).cast("int")
    block_of = lambda name, blocks: F.pmod(F.xxhash64(name), blocks).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["lang", "block", "own", "other", "source", "term", "share"]
    none = F.lit(None).cast("string")
    own = block_of("source", source_blocks).alias("own")
    counts = kept.select("lang", block_of("term", term_blocks).alias("block"), own, every(source_blocks).alias("other"), "source", "term", "share")
    unseen = groups.where("kept_terms > 0").select(
        "lang", every(term_blocks).alias("block"), own, "source", source_blocks.alias("n"), share(F.lit(0), F.col("tokens"), F.col("kept_terms")).alias("share")
    ).withColumn("other", every(F.col("n"))).withColumn("term", none)
    named = terms.select("lang", block_of("term", term_blocks).alias("block"), source_blocks.alias("n"), "term").withColumn("own", every(F.col("n")))
    named = named.withColumn("other", every(F.col("n"))).where("own <= other").withColumn("source", none).withColumn("share", F.lit(None).cast("long"))
    rows = counts.select(columns).unionByName(unseen.select(columns)).unionByName(named.select(columns))
    blocks = rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")
    tables = blocks.groupBy("lang", "block", "low", "high").applyInArrow(_joint_tables, "lang string, source string, other string, value long")
    return tables.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, for every source of every language.

    Part ``pair`` gives the source's divergence from each other source of the language;
    part ``term`` the ten terms that it uses more than the language as a whole, by what
    they add to the divergence from it. Ranks start at 1; ties go by item.

    Null texts, languages and sources count as empty ones. A source without kept terms
    uses all of them equally; without any in the language, divergences are 0. Repeated rows
    count each time. Long texts are read whole. An empty table gives an empty result;
    other columns are ignored. Inside a task, terms are told apart by 64-bit fingerprints.
    """
    blank = lambda c, name: F.coalesce(F.col(c), F.lit("")).alias(name)
    texts = documents.select(blank(lang_col, "lang"), blank(source_col, "source"), blank(text_col, "text"))
    steps = Steps(documents.sparkSession)
    counts = steps.store("counts", count_terms(texts))
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCUMENTS)
    terms = steps.store("terms", terms.drop("docs"))
    kept = steps.store("kept", counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "total"))
    steps.drop("counts")

    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept_terms"), F.sum("total").alias("lang_tokens"))
    tokens = kept.groupBy("lang", "source").agg(F.sum("n").alias("tokens"))
    groups = texts.select("lang", "source").distinct().join(tokens, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    groups = steps.store("groups", groups.join(sources, "lang"))

    priced = kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("tokens"), F.col("kept_terms")))
    named = terms.join(groups.select("lang", "kept_terms", "sources").distinct(), "lang")
    once = _source_pairs(priced, named, groups)
    both = F.explode(F.array(F.struct("source", "other"), F.struct(F.col("other").alias("source"), F.col("source").alias("other")))).alias("pair")
    found = once.select("lang", "value", both).select("lang", "pair.source", "pair.other", "value")
    others = groups.select("lang", F.col("source").alias("other"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> other").join(found, ["lang", "source", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    p, q = F.col("share"), share(F.col("total"), F.col("lang_tokens"), F.col("kept_terms"))
    telling = priced.withColumn("overall", q).where(p > F.col("overall"))
    gain = F.call_function("div", (p - F.col("overall")) * (p - F.col("overall")), p + F.col("overall"))
    telling = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gain.alias("value"))
    ranked = lambda df: df.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked(pairs).unionByName(ranked(telling).where(F.col("rank") <= TOP_TERMS))
