"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before kept, with their columns, and its
decisions take effect. Between stages the documents are stored as Parquet, so a lost
executor repeats work of one stage only.

Ids may be missing or repeated, and other columns pass through. An empty table gives an empty
result. What happens to null texts and repeated rows is said at each stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.jaccard_join import join_similar
from emporium.llm.packing import pack_documents
from emporium.llm.quality_rules import keep_good
from emporium.llm.queries import tokenizer_file
from emporium.llm.steps import Steps
from emporium.llm.suffix_dedup import remove_repeats
from emporium.session import shared_dir

# Near duplicates share this many hundredths of their distinct five-word shingles.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
# Passages of fifty words count as repeated. In the languages of the corpus nearly all have so many bytes.
PASSAGE_BYTES = 250


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Null and empty texts go; repeated rows share their fate."""
    return keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Repeated rows count as copies. A document without an id is kept only if its group has none with an id.
    """
    # Ids can repeat or be missing, so rows are told apart by a number. It is stored, as the rows are read several times.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = Steps(spark).store("rows", docs.select(row.alias("row"), F.struct("*").alias("document")))
    found = join_similar(rows.select("row", "document.text"), "row", words=SHINGLE_WORDS, percent=SIMILAR_PERCENT)
    chosen = found.where("row.number = component_id.number").select("row.number")
    return rows.join(chosen, rows["row.number"] == chosen["number"], "left_semi").select("document.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; documents with nothing left go, as do null texts."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeats(docs, length=PASSAGE_BYTES, carry=others).where("trim(kept_text) <> ''")
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*(columns.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences. A null text counts as empty; repeated rows are packed each."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the packed pieces come back."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
