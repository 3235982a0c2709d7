"""Corpus jobs over a folder of tables, each returning one row per document or piece.

The operators return texts, spans and ids; these jobs reduce them to counts and
digests, which are small enough to compare between runs.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_bpe,
    chat,
    exact_dedup,
    filter_audit,
    fingerprints,
    lexical_search,
    near_dedup,
    packing,
    personal_data,
    quality,
    secret_scan,
    sharding,
)
from tarmac.plans.common import read_table


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    found = exact_dedup.match_documents(exact_dedup.open_index(spark), read_table(spark, tables_dir, "documents"), "documents")
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it reads like text."""
    documents = read_table(spark, tables_dir, "documents")
    return quality.judge_documents(documents, quality.learn(documents, read_table(spark, tables_dir, "labels")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest document reachable over links of four-fifths shared four-word runs."""
    found = near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, with counts and a digest for the general kinds."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    general = [rule.kind for rule in secret_scan.GENERAL_RULES]
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in general),
        F.sha2(spelled(of_kind(*general)), 256).alias("base_sha256"),
        spelled(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences that all documents are cut into, with a checksum of each one's tokens."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def shards(spark: SparkSession, tables_dir: str, count: int = 8) -> DataFrame:
    """The shard and place of every document, and its shard once there is one more."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.shard_rows(documents, "doc_id", count)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` (conv_id, turn, role, text) in the template, read back from the output."""
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))

    def read_back(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, learned in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            said = list(chat.read_turns(text))
            loss = "".join(chat.unescape(text[span["start"] : span["end"]]) for span in learned)
            whole = "".join(f"{role}\n{content}\n" for role, content in said)
            digests = (hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss))
            rows.append(dict(zip(("n_turns", "turns_sha256", "loss_sha256", "loss_chars"), (len(said), *digests, len(loss)), strict=True)))
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    read = F.arrow_udf(read_back, "struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string>")
    return formatted.select("conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"), read("formatted", "loss_spans").alias("read")).select(
        "conv_id", "read.*", "formatted_chars"
    )


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair tokens of every document, and digests of the ids and of what they decode to."""
    encoded = byte_bpe.decode_documents(byte_bpe.encode_documents(read_table(spark, tables_dir, "documents")))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest for what is found by form."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(spelled(of_kind(*personal_data.KINDS)), 256).alias("base_sha256"),
        spelled(F.col("spans")).alias("spans"),
    )


def ranked_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most words with each benchmark item."""
    return lexical_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=20)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes in each language, at every place in every order."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version, and how alike they are."""
    documents = read_table(spark, tables_dir, "documents")
    return fingerprints.compare_with_edits(documents, fingerprints.learn_rarity(documents))
