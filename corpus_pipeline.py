"""From raw documents to training sequences, in five stages.

Each stage reads the documents that the one before it kept, as stored Parquet
files, and returns those it keeps; the last returns token sequences, which are
stored by length. A job that stops can go on from the last stage that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import exact_dedup, near_dedup, packing, quality, secret_scan
from tarmac.llm.frames import stored
from tarmac.plans.common import read_table
from tarmac.workspace import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that do not read like text, as learned from the labels."""
    return quality.good_documents(docs, quality.learn(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.new_documents(exact_dedup.open_index(spark), docs, "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return near_dedup.distinct_documents(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind, and count the characters again."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the tokens of every document into full sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    name, last = STAGES[-1]
    path = new_run_dir(spark, name)
    sequences = last(spark, docs, tables_dir)
    packing.write_buckets(sequences, path)
    return spark.read.schema(sequences.schema).parquet(path).select(sequences.columns)
