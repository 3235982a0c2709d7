"""Totals of each day, given out once the day is complete.

Flights arrive roughly in order of date. A day is complete once a flight dated more
than a week after it has come; until then its totals are running and may grow. A
flight of a complete day is late: it changes nothing that was given out, but is kept
in a table of its own, so that every flight is accounted for.

Everything is below one folder, ``home``:

* ``totals/batch=N/`` - complete days, each written once;
* ``late/batch=N/`` - flights that came too late;
* ``open/batch=N/`` - the running totals after a batch, one row for each day that is
  not yet complete;
* ``checkpoint/`` - the progress of the stream.

A batch starts from the running totals of the one before and overwrites only its own
folders, so one that broke off is done again without losing or repeating a day.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import operated
from tarmac.schema import FLIGHT_SCHEMA
from tarmac.streaming.jobs import AVAILABLE_NOW, decoded, start
from tarmac.workspace import folder_names, written

#: A day is complete when a flight dated more than this many days after it has come.
OPEN_DAYS = 7

#: A date before all flights: no day is complete yet.
_NONE_COMPLETE = datetime.date(1000, 1, 1)

_TOTALS = ["flights", "operated", "delay_minutes"]
_SCHEMA = "flight_date date, flights long, operated long, delay_minutes double"
_OPEN_SCHEMA = _SCHEMA + ", complete_to date"


def daily_totals(flights: DataFrame) -> DataFrame:
    """Flights of each date, those operated, and the sum of their arrival delays, unknown ones as 0."""
    minutes = F.when(operated(), F.coalesce("arr_delay", F.lit(0.0))).otherwise(0.0)
    return flights.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(operated()).alias("operated"), F.sum(minutes).alias("delay_minutes")
    )


def _read_open(spark: SparkSession, home: str, number: int) -> tuple[DataFrame, datetime.date]:
    """The running totals after a batch, and the date up to which days were complete."""
    if number < 0:
        return spark.createDataFrame([], _SCHEMA), _NONE_COMPLETE
    stored = spark.read.schema(_OPEN_SCHEMA).parquet(f"{home}/open/batch={number}")
    return stored.where("flight_date IS NOT NULL").drop("complete_to"), stored.agg(F.max("complete_to")).first()[0]


def _write_open(running: DataFrame, complete_to: datetime.date, home: str, number: int) -> None:
    # One row more, without a day, says up to which date days are complete.
    mark = running.sparkSession.createDataFrame([(None, None, None, None, complete_to)], _OPEN_SCHEMA)
    rows = running.withColumn("complete_to", F.lit(None).cast("date")).unionByName(mark)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{home}/open/batch={number}")


def stream_daily_totals(lines: DataFrame, home: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Give out the totals of each day of a stream of flight lines when the day is complete."""

    def take_in(batch: DataFrame, number: int) -> None:
        before, complete_to = _read_open(batch.sparkSession, home, number - 1)
        flights = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            late = F.col("flight_date") <= F.lit(complete_to)
            flights.where(late).write.mode("overwrite").parquet(f"{home}/late/batch={number}")
            counted = before.unionByName(daily_totals(flights.where(~late)))
            running = counted.groupBy("flight_date").agg(*(F.sum(c).alias(c) for c in _TOTALS))
            newest = flights.agg(F.max("flight_date")).first()[0]
            if newest:
                complete_to = max(complete_to, newest - datetime.timedelta(days=OPEN_DAYS + 1))
            complete = F.col("flight_date") <= F.lit(complete_to)
            running.where(complete).write.mode("overwrite").parquet(f"{home}/totals/batch={number}")
            _write_open(running.where(~complete), complete_to, home, number)
        finally:
            flights.unpersist()

    return start(decoded(lines), take_in, f"{home}/checkpoint", "append", trigger)


def close_days(spark: SparkSession, home: str) -> None:
    """Give out the days that are still open, since no more flights are expected for them.

    To be called while the stream is stopped. Flights of these days that come all the
    same are late.
    """
    if not written(spark, f"{home}/open/batch=0"):
        return
    last = max(int(name.removeprefix("batch=")) for name in folder_names(spark, f"{home}/open"))
    running, _ = _read_open(spark, home, last)
    newest = running.agg(F.max("flight_date")).first()[0]
    if newest:
        running.write.mode("overwrite").parquet(f"{home}/totals/batch={last}/closed")
        _write_open(spark.createDataFrame([], _SCHEMA), newest, home, last)


def read_daily_totals(spark: SparkSession, home: str) -> DataFrame:
    """All days given out, with the late flights added: ``flight_date, flights, operated, delay_minutes, late``."""
    if not written(spark, f"{home}/open/batch=0"):
        return spark.createDataFrame([], _SCHEMA + ", late long")
    read = spark.read.option("recursiveFileLookup", "true")
    given_out = read.schema(_SCHEMA).parquet(f"{home}/totals").withColumn("late", F.lit(0))
    late = daily_totals(read.schema(FLIGHT_SCHEMA).parquet(f"{home}/late")).withColumn("late", F.col("flights"))
    return given_out.unionByName(late).groupBy("flight_date").agg(*(F.sum(c).alias(c) for c in [*_TOTALS, "late"]))
