"""Conversation repair, source audit and toxicity against plain versions.

All turns and documents here are made up for the tests.
"""

import hashlib
import itertools
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import conversation_repair as cr
from emporium.llm import queries, source_audit, toxicity
from shop_tables import data_dir


def _legal(initials):
    body = initials[1:] if initials.startswith("s") else initials
    return initials == "" or bool(body) and len(body) % 2 == 0 and body == "ua" * (len(body) // 2)


def _every_repair(turns):
    """All repairs with at most two inserted turns in each gap: (cost, audit, repaired turns)."""
    inserts = [i for n in range(3) for i in itertools.product(("user", "assistant"), repeat=n)]
    partial = [(2 * len(i), "I" * len(i), tuple(f"{r}:" for r in i)) for i in inserts]
    for t in turns:
        edits = [(3, "D", ())]
        if t.fault not in ("blank", "duplicate"):
            more = t.fault == "truncated"
            edits.append((more, "K", (f"{t.role}:{t.text}",)))
            edits += [(2 + more, "R", (f"{r}:{t.text}",)) for r in ("user", "assistant")]
        partial = [
            (c + d + 2 * len(i), a + b + "I" * len(i), said + new + tuple(f"{r}:" for r in i))
            for c, a, said in partial for d, b, new in edits for i in inserts
        ]
    return [p for p in partial if _legal("".join(turn[:1] for turn in p[2]))]


@pytest.mark.parametrize("block", [1, 2, 256])
def test_repair_is_the_cheapest_of_all(monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK_TURNS", block)
    rng = random.Random(3)
    for _ in range(60):
        turns = [
            cr.Turn(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), str(i), rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
            for i in range(rng.randint(0, 3))
        ]
        cost, audit, said = min(_every_repair(turns))
        assert cr.repair(iter(turns)) == (cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest())


def test_repair_reports(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Bye"),
        (2, None, "user", None), (3, None, None, "x."), (3, 2, "assistant", " \t"),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, present string")
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4)], "conv_id long")
    found = {r["conv_id"]: r.asDict() for r in cr.repair_conversations(turns, ids).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    value = {k: [v[c] for c in columns] for k, v in found.items()}
    assert value[1] == [2, 0, 1, 1, 1, 6, "KKDD", digest("user:Hello.\nassistant:Hi!")]
    assert value[2] == [0, 1, 0, 0, 0, 3, "D", digest("")]
    assert value[3] == [0, 1, 0, 0, 1, 6, "DD", digest("")]
    assert value[4] == [0, 0, 0, 0, 0, 0, "", digest("")]
    assert cr.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation_is_read_in_blocks(spark):
    turns = spark.range(30_001).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    row = cr.repair_conversations(turns).first()
    assert (row["cost"], row["audit"]) == (2, "K" * 30_001 + "I")


def _same_as_sql(documents, tables):
    con = duckdb.connect()
    con.register("documents", tables) if not isinstance(tables, str) else con.execute(f"CREATE VIEW documents AS FROM '{tables}'")
    found = source_audit.audit_sources(documents)
    expected = con.execute(queries.source_divergence_sql())
    assert [c[0] for c in expected.description] == found.columns
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_audit_matches_sql(spark, folder):
    path = f"{data_dir(folder)}/documents.parquet"
    _same_as_sql(spark.read.parquet(path), path)


def test_source_audit_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 4)
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", 2)
    rng = random.Random(5)
    words = ["Éa", "éa", "b", "BB", "c3c", "日本", "long" * 5000] + [f"w{chr(97 + i)}" for i in range(12)]
    rows = [(rng.choice(["en", "1:x", "", None]), rng.choice(["a", "b", "c", "ab", "", None, "1:"]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(400)]
    rows += [("few", "a", "only here"), ("few", "b", None), ("en", "silent", "")] + [("en", "a", "same text")] * 11
    schema = "lang string, source string, text string"
    documents = spark.createDataFrame([(*r, 1) for r in rows], schema + ", term int")
    _same_as_sql(documents, documents.drop("term").toPandas())
    assert source_audit.audit_sources(documents.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    count, tokens, terms = 4 * 10**12 + 7, 9 * 10**13 + 1, 12_345_678
    found = spark.range(1).selectExpr(f"{count}L AS n", f"{tokens}L AS t", f"{terms}L AS v").select(source_audit.share(*map(F.col, "ntv"))).first()[0]
    assert found == 1 + 10**9 * (count + 2) // (tokens + 2 * terms)


def test_toxicity_of_held_out_documents(spark):
    rows = [tuple(r) for r in queries.toxicity_scores(spark, data_dir("sf0.01")).collect()]
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").count()
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, _, score, predicted in rows)
    seen = [(score, labels[i]) for i, held_out, score, _ in rows if held_out and i in labels]
    toxic, other = ([s for s, c in seen if c == k] for k in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in toxic for b in other]) >= 0.7


def test_toxicity_of_odd_rows(spark):
    rng = random.Random(1)
    syllables = ["ka", "lo", "mi", "ten", "ra", "su", "vel", "do"]
    prose = lambda extra: " ".join(["".join(rng.choices(syllables, k=3)) for _ in range(60)] + extra)
    toxic, ordinary = [prose(["gribblefax", "snorkwump"] * 2) for _ in range(40)], [prose([]) for _ in range(120)]
    model = toxicity.fit_model(toxic, ordinary, 0.25)
    texts = [None, "", "x" * 300_000, prose(["gribblefax", "snorkwump", "gribblefax"]), prose([]), prose([])]
    documents = spark.createDataFrame([(i, t, 0.1) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    found = toxicity.score_toxicity(documents, model, keep={"doc_id": documents["doc_id"]}).orderBy("doc_id").collect()
    assert [r["predicted"] for r in found] == [0, 0, 0, 1, 0, 0]
    assert toxicity.score_toxicity(documents.limit(0), model).count() == 0
    unknown = toxicity.fit_model([], ordinary, 0.0)
    assert toxicity.score_toxicity(documents, unknown).where("score > 0.001").count() == 0
