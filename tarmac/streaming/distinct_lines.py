"""Take in each flight line once, however often and however late its file is delivered.

A copy may come years after the first delivery, so no state that expires could tell
it. The stored lines themselves do: they lie in one folder for each month of flights,
and a batch is compared with the months that it brings. The stream keeps no state of
its own, and the work for a batch doesn't grow with the years that are stored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.streaming.jobs import AVAILABLE_NOW, start

_PLACE = ["file", "line_no"]
_STORED = "file string, line_no int, value string, batch int, month string"


def _month() -> Column:
    """The month in the name of a daily file, ``date=YYYY-MM-DD/...``; files named otherwise are taken together."""
    return F.concat(F.lit("m"), F.regexp_extract("file", r"date=([0-9]{4}-[0-9]{2})-[0-9]{2}", 1))


def stream_distinct_lines(lines: DataFrame, home: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Store every line of a stream below ``home`` unless its file and line number are stored already.

    A batch that broke off is done again: it isn't compared with what it had written
    itself, and replaces that.
    """

    def take_in(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        found = batch.select(*_PLACE, "value", _month().alias("month")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            months = [r[0] for r in found.select("month").distinct().collect()]  # bounded by the calendar
            new = found
            if number:
                stored = _read(spark, home).where(F.col("month").isin(months) & (F.col("batch") < number))
                new = found.join(stored.select(*_PLACE, "month"), [*_PLACE, "month"], "left_anti")
            once = new.dropDuplicates(_PLACE).hint("rebalance", "month")
            once.write.mode("overwrite").partitionBy("month").parquet(f"{home}/lines/batch={number}")
        finally:
            found.unpersist()

    return start(lines, take_in, f"{home}/checkpoint", "append", trigger)


def _read(spark: SparkSession, home: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(f"{home}/lines")


def read_distinct_lines(spark: SparkSession, home: str) -> DataFrame:
    """The stored lines: ``file, line_no, value``."""
    return _read(spark, home).select(*_PLACE, "value")
