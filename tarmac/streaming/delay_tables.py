"""Served delay tables that follow the deliveries of monthly archives.

Three tables of mean delays are kept in one serving table, told apart by ``result``:
departures by airport and carrier, departures by route, and arrivals by route. Each
date has a share of every mean: its flights, those with a known delay, and their sum.
An archive that brings a date again replaces that date's shares as a whole, and the
means follow from the shares, so no flight of an earlier batch is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import operated, whole_minutes
from tarmac.schema import LINE_FIELDS
from tarmac.sinks.serving import create, publish, read_serving
from tarmac.sources.lines import judge_fields
from tarmac.streaming.deliveries import import_archive_tree

DELAY_KEYS = ["result", "airport", "partner"]

#: Each result with the column of its partner and of the delay that it averages.
RESULTS = {
    "airport_carrier": ("carrier", "dep_delay"),
    "airport_destination": ("dest", "dep_delay"),
    "route_arrival": ("dest", "arr_delay"),
}

_SHARE_SCHEMA = "result string, airport string, partner string, flights long, known long, delay double, held_for date"


def _judged(records: DataFrame) -> DataFrame:
    """Archive records (text fields and ``flight_date``) as typed flights, with ``held_for``, their archive's date."""
    return judge_fields(records.select(F.col("flight_date").alias("held_for"), F.array(*LINE_FIELDS).alias("fields")), "fields")


def day_shares(records: DataFrame) -> DataFrame:
    """What every date adds to each mean; a date without any operated flight has one row without a ``result``."""
    parts = [
        F.struct(F.lit(result).alias("result"), F.col("origin").alias("airport"), F.col(partner).alias("partner"), F.col(delay).alias("delay"))
        for result, (partner, delay) in RESULTS.items()
    ]
    counts = operated() & F.col("reason").isNull()
    # The empty part stands for the date itself, whose earlier shares must go also if nothing takes their place.
    nothing = F.struct(*(F.lit(None).cast(kind).alias(name) for name, kind in [("result", "string"), ("airport", "string"), ("partner", "string"), ("delay", "double")]))
    each = _judged(records).select("held_for", F.inline(F.when(counts, F.array(*parts, nothing)).otherwise(F.array(nothing))))
    return each.groupBy(*DELAY_KEYS, "held_for").agg(
        F.count(F.lit(1)).alias("flights"), F.count("delay").alias("known"), F.sum("delay").alias("delay")
    )


def import_delays(
    spark: SparkSession, tree: str, home: str, years: tuple[int, int] = (1988, 2008), per_batch: int | None = None
) -> None:
    """Take in the archives below ``tree`` that are new since the last call, and bring the tables up to date.

    That is done after each batch of at most ``per_batch`` archives. Only dates of the
    ``years`` from first to last count. Below ``home``, ``shares`` has a folder for each
    date, ``delays`` is the serving table, and ``undecoded/batch=N`` has records that
    were kept but are no flights, with a reason.
    """
    create(spark, f"{home}/delays", mean_delays(spark.createDataFrame([], _SHARE_SCHEMA)).schema)

    def days_changed(changed: DataFrame, number: int) -> None:
        session = changed.sparkSession
        records = changed.where(F.year("flight_date").between(*years))
        bad = _judged(records).where("reason IS NOT NULL").select("held_for", *LINE_FIELDS, "reason")
        bad.write.mode("overwrite").parquet(f"{home}/undecoded/batch={number}")
        shares = day_shares(records).hint("rebalance", "held_for")
        shares.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("held_for").parquet(f"{home}/shares")
        publish(session, mean_delays(session.read.schema(_SHARE_SCHEMA).parquet(f"{home}/shares")), f"{home}/delays", DELAY_KEYS)

    import_archive_tree(spark, tree, home, years, per_batch, days_changed=days_changed)


def mean_delays(shares: DataFrame) -> DataFrame:
    """The three tables of the shares of all dates: ``result, airport, partner, flights, mean_delay``."""
    summed = shares.where("result IS NOT NULL").groupBy(*DELAY_KEYS)
    mean = F.sum("delay") / F.nullif(F.sum("known"), F.lit(0))
    return summed.agg(F.sum("flights").alias("flights"), whole_minutes(mean).alias("mean_delay"))


def read_delays(spark: SparkSession, home: str) -> DataFrame:
    """The delay tables that imports have kept below ``home``."""
    return read_serving(spark, f"{home}/delays")
