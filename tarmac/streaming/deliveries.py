"""Deliveries of monthly archives, where a newer archive replaces the days it brings again.

Archives arrive in a folder tree, in any folder of it. Each is read once: the
stream's checkpoint remembers which have been taken in, and an import without new
ones changes nothing. For every flight date the records of one archive are kept, the
one stored last; so an older archive that comes late brings only the days that no
newer one has. An archive that is changed in place is not read again.

Everything is below one folder, ``home``:

* ``daily/date=YYYY-MM-DD/`` - the kept records, as flight lines;
* ``days/batch=N/`` - what each archive of a batch holds for each date;
* ``rejects/batch=N/`` - unreadable archives and bad records, with a reason;
* ``checkpoint/`` - the progress of the import.

A batch that broke off is done again as a whole and replaces what it had written.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import LINE_FIELDS
from tarmac.sources.archives import read_archives, rejects, scan_archives, write_records
from tarmac.streaming.jobs import start
from tarmac.workspace import full_path, new_run_dir, remove_own_path

#: ``<year>/On_Time_On_Time_Performance_<year>_<month>.zip``, the month unpadded.
ARCHIVE_NAME = r"/([0-9]{4})/On_Time_On_Time_Performance_\1_([1-9]|1[0-2])\.zip\z"

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_DAY_SCHEMA = "path string, modified timestamp, flight_date date, flights long, carriers long"
_REJECT_SCHEMA = "path string, record_no long, reason string"

#: Receives the kept records of all dates that a batch has changed, each date whole, and the batch's number.
DaysChanged = Callable[[DataFrame, int], None]


def _below(spark: SparkSession, tree: str) -> Column:
    """The path of a file from the folder ``tree`` on."""
    return F.substr("path", F.lit(len(full_path(spark, tree)) + 1))


def archive_stream(spark: SparkSession, tree: str, years: tuple[int, int], per_batch: int | None = None) -> DataFrame:
    """Stream of the archives below ``tree`` for the years from first to last, with their paths below it.

    Spark passes over files and folders whose names begin with ``_`` or a dot.
    """
    # Without maxFileAge, a file stored a week before the newest one would be passed over.
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.zip", "maxFileAge": "36500d"}
    if per_batch:
        options["maxFilesPerTrigger"] = str(per_batch)
    files = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA).options(**options).load(tree)
    year = F.regexp_extract("path", ARCHIVE_NAME, 1).try_cast("int")
    return files.withColumn("path", _below(spark, tree)).where(year.between(*years))


def _newest(days: DataFrame) -> DataFrame:
    """Archives for each date, and the ``newest``: the one stored last, or of several the greatest path."""
    newest = F.max_by(F.struct("path", "flights", "carriers"), F.struct("modified", "path"))
    return days.groupBy("flight_date").agg(F.count(F.lit(1)).alias("archives"), newest.alias("newest"))


def import_archive_tree(
    spark: SparkSession,
    tree: str,
    home: str,
    years: tuple[int, int] = (1988, 2008),
    per_batch: int | None = None,
    days_changed: DaysChanged | None = None,
) -> None:
    """Take in the archives below ``tree`` that are new since the last import into ``home``.

    ``per_batch`` bounds the archives of a batch. ``days_changed`` is called at the
    end of each batch, to carry its dates on; for a batch that broke off it is called
    again.
    """
    for name, schema in (("days", _DAY_SCHEMA), ("rejects", _REJECT_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{home}/{name}/batch=-1")

    def take_in(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        staged = new_run_dir(session, "archive-records")
        read_archives(batch).write.parquet(staged)
        records = session.read.parquet(staged)
        good = records.where("record_no IS NOT NULL AND reason IS NULL")
        # The listing leaves out the content, so no archive is opened again.
        stored = scan_archives(session, tree).select(_below(session, tree).alias("path"), F.col("modificationTime").alias("modified"))
        held = good.groupBy("path", "flight_date").agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("carrier").alias("carriers"))
        held.join(stored, "path").write.mode("overwrite").parquet(f"{home}/days/batch={number}")
        rejects(records).write.mode("overwrite").parquet(f"{home}/rejects/batch={number}")
        newest = _newest(_days(session, home)).select("flight_date", "newest.path")
        kept = good.join(newest, ["flight_date", "path"], "left_semi").select(*LINE_FIELDS, "flight_date")
        write_records(kept, f"{home}/daily")
        if days_changed:
            days_changed(kept, number)
        remove_own_path(session, staged)

    start(archive_stream(spark, tree, years, per_batch), take_in, f"{home}/checkpoint", "append").awaitTermination()


def _days(spark: SparkSession, home: str) -> DataFrame:
    return spark.read.schema(_DAY_SCHEMA).parquet(f"{home}/days")


def import_rejects(spark: SparkSession, home: str) -> DataFrame:
    """Unreadable archives (``record_no`` NULL) and bad records of all imports: ``path, record_no, reason``."""
    return spark.read.schema(_REJECT_SCHEMA).parquet(f"{home}/rejects").select("path", "record_no", "reason")


def imported_days(spark: SparkSession, home: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """What is held for every date from ``first`` to ``last``, also where nothing was found.

    Columns ``flight_date``; ``archives`` with records for the date; ``source``, the
    path of the one whose records are kept; their number ``flights``; and how many
    different ``carriers`` they name.
    """
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("flight_date"))
    number = lambda column: F.coalesce(column, F.lit(0)).cast("bigint")
    return calendar.join(_newest(_days(spark, home)), "flight_date", "left").select(
        "flight_date",
        number("archives").alias("archives"),
        F.col("newest.path").alias("source"),
        number("newest.flights").alias("flights"),
        number("newest.carriers").alias("carriers"),
    )
