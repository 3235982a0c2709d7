"""Ingest of zipped monthly on-time archives.

An archive ``.../<stem>.zip`` holds ``<stem>.csv``: one header line, then one
record per flight of the month, comma-separated with double-quote quoting
(a doubled quote is a literal quote). The job keeps thirteen fields and the
flight date of every good record and writes them as daily folders of flight
lines; unreadable archives and bad records go to a rejects table with a
reason.

The only Python step reads the archives: a zip cannot be split and Spark has
no zip codec, so ``applyInPandas`` opens each archive and yields the kept fields
of its records in bounded chunks. A quoted field may be of any length and hold
line breaks. Validation, counting and the partitioned write are Spark's.
"""

from __future__ import annotations

import csv
import io
import itertools
import operator
import posixpath
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import LINE_FIELDS
from tarmac.sources.tables import CSV_READ, DATE_PARTITION, write_by_date
from tarmac.workspace import new_run_dir, remove_own_path

# Positions of the kept fields in a raw record, in flight-line order:
# Year, Month, DayofMonth, DayOfWeek, UniqueCarrier, FlightNum, Origin, Dest,
# CRSDepTime, DepDelay, CRSArrTime, ArrDelay, Cancelled.
KEPT_POSITIONS = [0, 2, 3, 4, 6, 10, 11, 17, 23, 25, 34, 36, 41]
# Position of FlightDate (YYYY-MM-DD).
DATE_POSITION = 5
# A record needs every position up to Cancelled.
MIN_FIELDS = 42

REASON_CORRUPT = "corrupt_archive"
REASON_SHORT = "short_record"
REASON_BAD_DATE = "bad_date"

# One row per archive (record_no NULL, readable and bytes set) and one per data record.
RECORD_COLUMNS = ["path", "record_no", "readable", "bytes", "n_fields", *LINE_FIELDS, "raw_date"]
RECORD_SCHEMA = (
    "path string, record_no long, readable boolean, bytes long, n_fields int, "
    + ", ".join(f"{name} string" for name in LINE_FIELDS)
    + ", raw_date string"
)

_CHUNK_BYTES = 1 << 20


def member_name(path: str) -> str | None:
    """The CSV member an archive must hold: its file name with ``.csv`` for ``.zip``."""
    name = posixpath.basename(path)
    return name[:-4] + ".csv" if name.endswith(".zip") else None


def _readable_member(content: bytes, member: str | None) -> zipfile.ZipFile | None:
    """Open the archive if it is a valid zip whose member decompresses with a good checksum."""
    if member is None:
        return None
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        with zf.open(member) as fh:
            while fh.read(_CHUNK_BYTES):
                pass
        return zf
    except (zipfile.BadZipFile, KeyError, OSError, EOFError, ValueError, RuntimeError, NotImplementedError):
        return None


def _archive_rows(path: str, content: bytes, length: int | None, chunk: int) -> Iterator[list[tuple]]:
    member = member_name(path)
    # A bad checksum shows only at the end, so the member is read through before any record counts.
    archive = _readable_member(content, member)
    nothing = (None,) * (len(LINE_FIELDS) + 1)
    yield [(path, None, archive is not None, length, None, *nothing)]
    if archive is None:
        return
    kept = operator.itemgetter(*KEPT_POSITIONS, DATE_POSITION)
    with archive.open(member) as fh:
        records = enumerate(csv.reader(io.TextIOWrapper(fh, encoding="utf-8", errors="replace", newline="")))
        next(records, None)  # the header line
        while part := list(itertools.islice(records, chunk)):
            yield [
                (path, no, None, None, len(r), *(kept(r) if len(r) >= MIN_FIELDS else nothing)) for no, r in part
            ]


def read_archives(archives: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Read each archive (``path, content`` and optionally ``length``) into archive and record rows.

    One row per archive (``record_no`` NULL) says whether it is ``readable``
    and its length in ``bytes``. One row per data record of a readable archive
    (header excluded, ``record_no`` from 1) has the number of its fields, the
    thirteen kept fields as text, never trimmed, its ``flight_date`` and the
    ``reason`` if it is rejected. At most ``chunk`` records are held at once.
    """
    has_length = "length" in archives.columns
    src = archives.select("path", "content", (F.col("length") if has_length else F.length("content")).alias("length"))

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for pdf in batches:
            for path, content, length in zip(pdf["path"], pdf["content"], pdf["length"]):
                for rows in _archive_rows(path, content or b"", None if pd.isna(length) else int(length), chunk):
                    frame = pd.DataFrame(rows, columns=RECORD_COLUMNS, dtype=object)
                    yield frame.astype({"record_no": "Int64", "bytes": "Int64", "n_fields": "Int32", "readable": "boolean"})

    # As a group of its own, each archive goes to Python alone, not with all others of its task.
    rows = spread_archives(src).groupBy("path").applyInPandas(unzip, RECORD_SCHEMA)
    raw_date = F.col("raw_date")
    flight_date = F.when(raw_date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(raw_date, "yyyy-MM-dd"))
    reason = (
        F.when(~F.col("readable"), F.lit(REASON_CORRUPT))
        .when(F.col("n_fields") < MIN_FIELDS, F.lit(REASON_SHORT))
        .when(F.col("record_no").isNotNull() & F.col("flight_date").isNull(), F.lit(REASON_BAD_DATE))
    )
    return rows.withColumn("flight_date", flight_date).withColumn("reason", reason).drop("raw_date")


def spread_archives(archives: DataFrame) -> DataFrame:
    """One archive per task where possible.

    A zip is unsplittable and holds a whole month, so archives are hashed on
    their path over the session's shuffle partitions. The explicit count keeps
    adaptive execution from packing several (small-looking, compressed)
    archives into one task.
    """
    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(n, "path")


def good_records(records: DataFrame) -> DataFrame:
    """Accepted records: thirteen text fields and ``flight_date``."""
    accepted = F.col("record_no").isNotNull() & F.col("reason").isNull()
    return records.where(accepted).select(*LINE_FIELDS, "flight_date")


def rejects(records: DataFrame) -> DataFrame:
    """Rejected archives and records: ``path, record_no, reason``."""
    return records.where(F.col("reason").isNotNull()).select("path", "record_no", "reason")


def manifest(records: DataFrame) -> DataFrame:
    """One row per archive named ``..._<year>_<month>.zip``: readability and record counts."""
    name_pattern = r"_([0-9]+)_([1-9][0-9]*)\.zip$"
    is_record = F.col("record_no").isNotNull()
    return (
        records.where(F.col("path").rlike(name_pattern))
        .groupBy("path")
        .agg(
            F.bool_or("readable").alias("readable"),
            F.count("record_no").alias("records"),
            F.count_if(is_record & F.col("reason").isNull()).alias("accepted"),
            F.count_if(is_record & F.col("reason").isNotNull()).alias("rejected"),
            F.max("bytes").alias("bytes"),
        )
        .select(
            "path",
            F.regexp_extract("path", name_pattern, 1).cast("int").alias("year"),
            F.regexp_extract("path", name_pattern, 2).cast("int").alias("month"),
            "readable",
            "records",
            "accepted",
            "rejected",
            "bytes",
        )
    )


def scan_archives(spark: SparkSession, root: str) -> DataFrame:
    """Binary listing of every ``*.zip`` below ``root`` (year folders of monthly archives)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(root)
    )


def ingest_archives(archives: DataFrame, flights_root: str, rejects_root: str) -> None:
    """Unzip, parse and write good records as daily folders and the rest as a rejects table.

    Both outputs are replaced for the dates (flight table) or wholly (rejects)
    they cover, so rerunning over the same archives duplicates nothing.
    """
    # The records are stored once, so no archive is read again for the second output.
    spark = archives.sparkSession
    staged = new_run_dir(spark, "archive-records")
    read_archives(archives).write.parquet(staged)
    records = spark.read.parquet(staged)
    write_records(good_records(records), flights_root)
    rejects(records).write.mode("overwrite").parquet(rejects_root)
    remove_own_path(spark, staged)


def write_records(good: DataFrame, root: str) -> None:
    """Write accepted records as daily folders of flight lines, replacing the dates they hold."""
    blank_as_null = {name: F.nullif(name, F.lit("")) for name in LINE_FIELDS}
    write_by_date(good.withColumns(blank_as_null).withColumnRenamed("flight_date", DATE_PARTITION), root)


def read_raw_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Daily folders of flight lines as thirteen text fields plus ``flight_date``; blank fields are empty text."""
    schema = ", ".join(f"{name} string" for name in LINE_FIELDS) + f", {DATE_PARTITION} date"
    raw = spark.read.schema(schema).options(**CSV_READ).csv(root)
    fields = [F.coalesce(name, F.lit("")).alias(name) for name in LINE_FIELDS]
    return raw.select(*fields, F.col(DATE_PARTITION).alias("flight_date"))
