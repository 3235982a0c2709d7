"""Drop texts that were seen before, against an index that outlives the job.

The index is a table with one row per distinct text: the SHA-256 of the text
with white space evened out, the id of the document that stays, and the name of
the batch that brought it. It is bucketed and sorted by digest, so a new batch is
compared with it by a sort-merge anti-join that moves only the new digests, and
what is new is appended.

The caller names each batch. A batch that comes again under its name, as after a
job that broke off, finds the texts that it brought itself and gives the same answer.

Texts are equal when they are the same after every run of white space (space,
tab, line feed, vertical tab, form feed, carriage return) is made one space. A
null text counts as empty. Of equal texts in a batch the smallest id stays, a
null id last; a text that the index already has keeps the id it has there.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.frames import free_name, nulls_last, stored, whole_text
from tarmac.workspace import new_run_dir


class DigestIndex(NamedTuple):
    """The index table's name in the catalog and its number of buckets."""

    table: str
    buckets: int


def open_index(spark: SparkSession, name: str | None = None, path: str | None = None, buckets: int | None = None) -> DigestIndex:
    """Open the index stored at ``path``, making it if it is not there.

    Without a name and path it is a new one in the shared folder. The number of
    buckets is fixed when the index is made: as many as the session's shuffle
    partitions unless given, and the same number must be given to open it again.
    """
    name = name or f"text_digests_{uuid.uuid4().hex[:12]}"
    path = path or new_run_dir(spark, name)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return DigestIndex(name, buckets)


def text_digest(text: str | Column) -> Column:
    """SHA-256, as binary, of the text with white space evened out."""
    return F.unhex(F.sha2(F.regexp_replace(whole_text(text), r"[\x20\x09-\x0D]+", " "), 256))


def add_batch(index: DigestIndex, digests: DataFrame, batch: str) -> None:
    """Append the texts that the index lacks, as brought by ``batch``.

    ``digests`` has ``digest`` and ``doc_id`` and may hold a text many times.
    """
    spark = digests.sparkSession
    known = spark.table(index.table)
    first = digests.groupBy("digest").agg(F.min(nulls_last("doc_id")).alias("first"))
    new = first.join(known.hint("merge"), "digest", "left_anti")
    rows = new.select("digest", F.col("first.value").alias("keep_id"), F.lit(batch).alias("batch"))
    rows.repartition(index.buckets, "digest").write.insertInto(index.table)
    spark.catalog.refreshTable(index.table)


def match_documents(index: DigestIndex, documents: DataFrame, batch: str) -> DataFrame:
    """Add the documents to the index and say for each which document stays.

    Returns one row per document: doc_id, digest, keep_id, group_size (rows of
    this batch with that text), kept.
    """
    digests = stored(documents.select("doc_id", text_digest("text").alias("digest")), "digests")
    add_batch(index, digests, batch)
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    known = documents.sparkSession.table(index.table).select("digest", "keep_id")
    return (
        digests.join(known.join(sizes, "digest"), "digest")
        .select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
    )


def new_documents(index: DigestIndex, documents: DataFrame, batch: str) -> DataFrame:
    """Add the documents to the index and return one row for each text that this batch brought, with all columns.

    One copy is chosen before the shuffle in every task, so a text that fills
    a third of the corpus moves as a few rows.
    """
    digest, rank = free_name(documents, "digest"), free_name(documents, "copy_rank")
    add_batch(index, documents.select("doc_id", text_digest("text").alias("digest")), batch)
    by_text = Window.partitionBy(digest).orderBy(F.col("doc_id").asc_nulls_last(), F.col("text"))
    brought = documents.sparkSession.table(index.table).where(F.col("batch") == batch).select(F.col("digest").alias(digest))
    return (
        documents.withColumn(digest, text_digest("text"))
        .withColumn(rank, F.row_number().over(by_text))
        .where(F.col(rank) == 1)
        .join(brought.hint("merge"), digest, "left_semi")
        .select(*(documents[c] for c in documents.columns))
    )
