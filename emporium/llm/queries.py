"""Each operator applied to a folder of tables: ``(spark, data_dir)`` to a DataFrame.

``data_dir`` holds documents, pages, conversations and embeddings as Parquet. The
tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    bpe, chat_format, conversation_repair, embedding_dedup, jaccard_join, license_scan, packing, quality_rules, source_audit,
    suffix_dedup, toxicity, url_filter, warc,
)
from emporium.session import cut_lineage, shared_dir

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the URL rules."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject every document by the quality rules' estimated reliability."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and back; report counts and digests of both."""
    return bpe.encode_documents(table(spark, data_dir, "documents"), tokenizer_file(), keep_ids=False)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors of equal label with a cosine of at least 0.98 and keep one of each linked group."""
    return embedding_dedup.link_vectors(table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, storing equal payloads once, and report what the archives hold.

    The archives stay in a new folder below the session's shared folder. A response's
    size and digest are taken from the payload as read back.
    """
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    files = cut_lineage(warc.write_warc(warc.page_records(table(spark, data_dir, "pages")), folder))
    stored = F.col("record_type") == "response"
    page = lambda c: F.expr(f"try_cast(substring({c}, {len('urn:page:') + 1}) AS bigint)")
    return warc.read_warc(spark, files, folder).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every byte covered by a 400-byte string that occurs twice; report sizes and a digest of the rest."""
    found = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of 3-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join.join_similar(table(spark, data_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, read them back and report digests of turns and of the text under the loss mask.

    ``turns`` has conv_id, turn, role and text.
    """
    formatted = chat_format.format_chats(turns.withColumn("content", chat_format.text_part(F.col("text"))))
    joined = lambda turn_text: F.array_join(F.transform("turns", turn_text), "")
    loss = joined(lambda t: t["loss"])
    return chat_format.read_chats(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))).cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license phrases, notices and texts in every document."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the word use of each language's sources, and name the terms that set each source apart."""
    return source_audit.audit_sources(table(spark, data_dir, "documents"))


def source_divergence_sql() -> str:
    """What ``source_divergence`` returns, in DuckDB's SQL over ``documents``."""
    return resources.files(__package__).joinpath("source_divergence.sql").read_text()


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Count the faults in conversations and repair their turn structure at the lowest cost.

    ``turns`` has conv_id, turn, role and text; ``conversations`` names every conversation to report.
    """
    return conversation_repair.repair_conversations(turns, conversations)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of them, chosen by id, is held out from training."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn_toxicity(documents, table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model, keep={"doc_id": F.col("doc_id"), "held_out": held_out})
