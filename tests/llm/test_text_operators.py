"""Quality rules, BPE, packing, repeated passages, near duplicates and licenses against plain versions."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from emporium.llm import bpe, jaccard_join, license_scan, packing, quality_rules, suffix_dedup

SCHEMA = "doc_id long, text string, n_words string, sequence_id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, copies, near copies, shared passages and low-entropy runs."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["an", "le", "Th", "é", "or", "st", "ing", "ü"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() + rng.choice(["", "", ",", "."]) for _ in range(n))
    passage, base = prose(150), prose(120).split(" ")
    found = [None, "", " \n\t ", "one", "Two words", "three little words", "a" * 3000, "ab " * 900, "<|endoftext|>x <|endoftext|>", "日本語 🎉 \x1c\x85"]
    found += [prose(rng.randint(1, 400)) for _ in range(25)]
    found += [prose(30) + "\n" + passage + "\n" + prose(30) for _ in range(4)] + [passage, passage, prose(6000)]
    for edits in (0, 0, 1, 1, 2, 3, 8, 30):
        copy = base.copy()
        for at in rng.sample(range(len(copy)), edits):
            copy[at] = word() + "x"
        found.append(" ".join(copy).upper() if edits == 1 else " ".join(copy))
    found.append("\n".join(["same line here"] * 5 + ["Released under the MIT License.", "mit license mit license"]))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The last two columns clash with columns that operators return.
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_features_match_a_plain_count(documents, texts):
    rows = {r.doc_id: r for r in quality_rules.judge_quality(documents).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        repeated = {k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(j, j + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_verdicts_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality_rules.judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed and quality is not null").collect()
    assert all(r.kept for r in rows if r.quality == 1)
    bad = [r for r in rows if r.quality == 0]
    assert sum(not r.kept for r in bad) >= 0.9 * len(bad)


def test_keep_good_keeps_rows_as_they_are(documents):
    kept = {r.doc_id for r in quality_rules.judge_quality(documents).where("kept").collect()}
    rows = quality_rules.keep_good(documents)
    assert rows.columns == documents.columns
    assert {r.doc_id for r in rows.collect()} == kept


def test_bpe_equals_the_tokenizers_library(documents, texts):
    library = Tokenizer.from_file(tokenizer_file())
    rows = {r.doc_id: r for r in bpe.encode_documents(documents, tokenizer_file()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_special_tokens_outlive_the_remembered_words(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    coder, library = bpe.ByteBpe(bpe.read_tokenizer(tokenizer_file())), Tokenizer.from_file(tokenizer_file())
    for text in ("five words to be remembered", "one<|endoftext|>two", "<|endoftext|> more words than that"):
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_both_exact_merges_agree():
    coder, rng = bpe.tokenizer(bpe.read_tokenizer(tokenizer_file())), random.Random(3)
    words = ["".join(rng.choice("aehnrst ") for _ in range(rng.randint(1, 30))).encode() for _ in range(300)]
    ids, owner = coder.merge_together(words)
    assert [ids[owner == i].tolist() for i in range(len(words))] == [coder.merge(w) for w in words]


def test_packing_holds_every_token_once(documents, texts):
    library = Tokenizer.from_file(tokenizer_file())
    rows = packing.pack_documents(documents, tokenizer_file(), per_partition=20).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    assert len(sequences) <= packing.fewest_bins(np.array([r.length for r in rows]), 2048) + 2


def test_packing_takes_very_long_white_space(spark):
    text = "one" + " " * 1_100_000 + "two<|endoftext|>"
    ids = np.array(Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids + [0], dtype="<u4")
    documents = spark.createDataFrame([(1, text), (2, "three")], "doc_id long, text string")
    rows = packing.pack_documents(documents, tokenizer_file()).collect()
    own = [r for r in rows if r.doc_id == 1]
    assert sum(r.length for r in own) == len(ids) and len(rows) == len(own) + 1
    assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(5)
    assert packing.fewest_bins(np.array([60, 60, 60]), 100) == 3
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        _, _, filled = packing.best_fit(lengths, 100)
        assert filled.max() <= 100 and filled.sum() == lengths.sum()
        assert packing.fewest_bins(lengths, 100) <= len(filled)


def test_repeated_passages_equal_brute_force(documents, texts):
    raw, length = [(t or "").encode() for t in texts], 400
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(documents, carry=["n_words"]).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b) + 1, dtype=bool)
        for at in range(len(b) - length + 1):
            if seen[b[at : at + length]] > 1:
                gone[at : at + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(b), int(gone.sum()), spans)
        assert rows[i].kept_sha256 == hashlib.sha256(kept).hexdigest() and rows[i].carried.n_words == "x"


def test_copies_of_a_text_do_not_meet_in_one_task(spark):
    """Each of three tasks reads a hundred copies; each sends one on, next to the nine chosen ids."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        texts = spark.range(0, 300, 1, 3).selectExpr("id div 300 AS text_id", "repeat('same', 1 + int(id div 300)) AS text")
        found = suffix_dedup._one_of_each(texts, spark.range(0, 9, 1, 1).selectExpr("id AS text_id", "-id AS ranges").hint("merge"))
        assert list(map(tuple, found.collect())) == [(0, "same", 0)]
        plans, sent = [found._jdf.queryExecution().executedPlan()], 0
        for plan in plans:
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
            if plan.nodeName() == "Exchange":
                sent += plan.metrics().apply("shuffleRecordsWritten").value()
        assert sent == 3 + 9
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_sets_equal_brute_force(documents, texts, words, percent):
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    sets = []
    for text in texts:
        w = WORD.findall((text or "").translate(lower))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = jaccard_join.join_similar(documents, words=words, percent=percent).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))]


def test_corpus_loses_repeated_passages_of_fifty_words(spark):
    """The words are made up for the test."""
    own = lambda tag, n: " ".join(f"{tag}{i:04}" for i in range(n))
    passage = own("w", 51)
    docs = spark.createDataFrame([(1, f"{own('a', 60)} {passage} {own('b', 60)}"), (2, f"{own('c', 61)} {passage} {own('d', 60)}"), (3, own("e", 60))], "doc_id long, text string")
    assert len(passage.encode()) < suffix_dedup.MIN_REPEAT_BYTES
    # The blanks around the passage repeat with it.
    left = {k: t.replace(" ", "") for k, t in map(tuple, corpus_pipeline.without_repeated_passages(spark, docs, "").collect())}
    assert left == {k: "".join(own(c, 60 + (c == 'c')) for c in parts).replace(" ", "") for k, parts in ((1, "ab"), (2, "cd"), (3, "e"))}


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(200)) for letter in "abc")
    rows = [(1, a), (1, a + " more"), (None, a + " less"), (None, b), (5, b + " more"), (3, b + " less"), (None, c), (None, c), (1, "short"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) in [sorted([first, (3, b + " less"), (None, c), (1, "short"), (None, None)], key=str) for first in rows[:2]]


def test_one_deletion_segments_lose_no_similar_pair():
    """With a huge corpus in view most segments may differ by one; similar sets still share a key."""
    rng, percent = np.random.default_rng(1), 90
    bands = jaccard_join.size_bands(400, percent, 10**10)
    assert any(b.near for b in bands)
    for size in (9, 10, 13, 19, 40, 80, 200, 390):
        for _ in range(20):
            a = rng.integers(0, 1 << 62, size).astype(np.uint64)
            add = int(rng.integers(0, 3))
            drop = max(0, int(jaccard_join.most_differences(2 * size + add, percent)) - add) // 2
            b = np.concatenate([a[drop:], rng.integers(0, 1 << 62, add).astype(np.uint64)])
            if len(np.intersect1d(a, b)) * 100 < percent * len(np.union1d(a, b)):
                continue
            grams, doc = np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
            keys, holder = jaccard_join.index_entries(grams, doc, np.array([len(a), len(b)]), bands, percent)
            assert set(keys[holder == 0]) & set(keys[holder == 1])


def test_sketches_never_exceed_the_true_difference():
    rng, percent = np.random.default_rng(2), 80
    a = rng.integers(0, 1 << 62, 5000).astype(np.uint64)
    for b in (a, a[:900], a[:4000], np.concatenate([a[300:], a[:300] + np.uint64(1)]), rng.integers(0, 1 << 62, 4500).astype(np.uint64)):
        sizes = np.array([len(a), len(b)])
        x, y = jaccard_join.equal_length(jaccard_join.parity_sketches(np.concatenate([a, b]), np.repeat([0, 1], sizes), sizes, percent))
        differ = np.bitwise_count(x ^ y).sum()
        assert differ <= len(np.setxor1d(a, b))
    assert differ > jaccard_join.most_differences(len(a) + len(b), percent)


def test_long_texts_of_one_template_are_not_all_paired(spark, monkeypatch):
    """Made-up texts of 7,000 words share a third of them; only the last two are similar."""
    rng, pairs, verify = random.Random(4), [], jaccard_join._verify
    monkeypatch.setattr(jaccard_join, "_verify", lambda found, *rest: pairs.append(found.count()) or verify(found, *rest))
    words = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    template = words(2300)
    rows = [(i, f"{template} {words(4700)}") for i in range(40)]
    rows.append((40, rows[-1][1] + " end"))
    found = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), words=5, percent=80).collect()
    assert {r["doc_id"] for r in found if r["doc_id"] != r["component_id"]} == {40}
    assert sum(pairs) <= 3


def test_shared_buckets_keep_every_meeting(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_ENTRIES", 1000)
    rng = random.Random(6)
    rows = [(rng.choice([1, 2, rng.randrange(3000)]), rng.randrange(1500)) for _ in range(6000)]
    entries = spark.createDataFrame(rows, "bucket long, node long").repartition(5)
    found = [tuple(r) for r in jaccard_join.shared_buckets(entries, len(rows)).collect()]
    of = {}
    for bucket, node in rows:
        of.setdefault(bucket, set()).add(node)
    shared = {(b, n) for b, nodes in of.items() if len(nodes) > 1 for n in nodes}
    assert len(found) == len(set(found)) and shared <= set(found) <= set(rows)
    assert len(set(found) - shared) <= 16


def test_license_places_and_labels(documents, texts):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents).collect()}
    last = rows[len(texts) - 1]
    assert (last.n_base, last.base_labels, last.first_word, last.last_word) == (3, "mit", 18, 22)
    assert last.labels == "mit" and last.score == 0.95
    assert rows[0].n_words == 0 and rows[0].first_word is None and rows[0].labels == "" and rows[0].score == 0


def test_surer_license_rule_suppresses_what_it_contains():
    found = license_scan.detect(b"spdx license identifier apache 2 0 and mit license".split())
    assert [(d.first_word, d.end_word, d.label) for d in found] == [(0, 6, "apache-2.0"), (7, 9, "mit")]


def test_license_rules_on_a_long_repetitive_text():
    """The kept detections are those that a comparison with every kept one leaves, and a megabyte takes seconds."""
    rng = random.Random(8)
    phrases = ["mit license", "licensed under the apache license version 2 0", "gnu general public license v3", "all rights reserved", "text", "gpl"]
    words = " ".join(rng.choices(phrases, k=300)).encode().split()
    text, kept = b" " + b" ".join(words) + b" ", []
    for rule in license_scan.signatures():
        for found in rule.pattern.finditer(text):
            first, end = text[: found.start() + 1].count(b" ") - 1, text[: found.end() + 1].count(b" ") - 1
            if not any(a <= first and end <= b for a, b, _ in kept):
                kept.append((first, end, rule.label))
    assert [tuple(d[:3]) for d in license_scan.detect(words)] == kept
    start = time.process_time()
    assert len(license_scan.detect(b"mit license".split() * 90_000)) == 179_999  # "license mit" counts too
    assert time.process_time() - start < 30


def spellings(pattern):
    """Every text that a pattern of words, sets, options and groups matches."""
    for part, choices in (
        (r"\[(\w+)\]", lambda found: found[1]),
        (r"([\w ])\?", lambda found: (found[1], "")),
        (r"\(\?:([^()]*)\)(\??)", lambda found: found[1].split("|") + [""] * len(found[2])),
    ):
        if found := re.search(part, pattern):
            return [s for c in choices(found) for s in spellings(pattern[: found.start()] + c + pattern[found.end() :])]
    return [pattern]


@pytest.mark.parametrize(("text", "labels"), [
    ("SPDX-License-Identifier: MIT", "mit"),
    ("Released under GPLv3", "gpl-3.0"),
    ("distributed under the terms of the GNU GPL version 2", "gpl-2.0"),
    ("zlib licence", "zlib"),
    ("License: ISC", "isc"),
    ("(c) 2024 Acme. All rights reserved.", "all-rights-reserved"),
    ("placed in the public domain", "public-domain"),
    *((pattern.replace("(?: or)?", ""), label) for label, _, priority, _, pattern in license_scan.TEXTS if priority == 1),
])
def test_each_license_notice_is_found_alone(spark, text, labels):
    found = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert labels in found.labels.split(",") and found.score > 0


def test_license_names_are_found_in_every_spelling():
    for text, label in {
        "freebsd license": "bsd-2-clause", "zero clause bsd license": "0bsd", "0bsd license": "0bsd", "gpl3 license": "gpl-3.0",
        "licensed under gplv2 or later": "gpl-2.0", "lgplv3 license": "lgpl-3.0", "mpl2 0 license": "mpl-2.0",
    }.items():
        assert [d.label for d in license_scan.detect(text.encode().split())] == [label]
    # Each rule's keyword begins a word of all that its pattern matches, whichever branches and options are taken.
    for rule in license_scan.signatures():
        for words in spellings(rule.pattern.pattern.decode().removesuffix("(?= )")):
            assert rule.pattern.match(words.encode() + b" ") and " " + rule.keyword.decode() in words


def test_empty_tables_give_empty_results(empty):
    for result in (
        quality_rules.judge_quality(empty), quality_rules.keep_good(empty), bpe.encode_documents(empty, tokenizer_file()),
        packing.pack_documents(empty, tokenizer_file()), suffix_dedup.remove_repeats(empty), jaccard_join.join_similar(empty),
        license_scan.scan_licenses(empty),
    ):
        assert result.collect() == []


def test_pipeline_from_odd_documents_to_sequences(spark, texts, tmp_path):
    """Null and empty texts, repeated rows and an extra column go through all stages; each kept text is packed once."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string"
    rng = random.Random(9)
    good = [" ".join(f"{rng.choice(['the', 'of', 'and'])} word{rng.randrange(10**6)}" for _ in range(150)) + "." for _ in range(12)]
    rows = [(i, t, "en", None, len(t or ""), "x") for i, t in enumerate(good + [good[0], good[1] + " more"] + texts[:8])] + [(None, None, None, None, None, None)] * 2
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/full/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    ids = {r["doc_id"] for r in packed}
    assert set(range(12)) <= ids and not ids & {12, 13}
    sizes = Counter()
    for r in packed:
        sizes[r["sequence_id"]] += r["length"]
    assert max(sizes.values()) <= 2048
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
