"""Forecast of a flight's arrival delay from what is known when it leaves.

A flight arrives as late as it left, but for what it gains or loses on the way.
The model adds up what flights of the same departure delay, carrier, origin,
destination and route have lost on average. Each of these effects is learned from
what the ones before it leave unexplained, and is drawn towards zero by as much as
chance could have made it, so that a route with a handful of flights hardly counts.

All rows are learned from, but only once: they are first summed for each
combination of the groups, and every later step works on these sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import operated
from tarmac.workspace import new_run_dir, remove_own_path

#: Departure delays are taken together by this many minutes; all beyond the last band are in it.
BAND_MINUTES = 15
LAST_BAND = 12

#: The effects beyond the mean over all flights, in the order in which they are learned.
EFFECTS = ("band", "carrier", "origin", "dest", "route")

_MEAN = "mean_loss"


def _levels() -> dict[str, Column]:
    """The group that a flight belongs to for each effect, as text."""
    band = F.greatest(F.lit(-1), F.least(F.lit(LAST_BAND), F.floor(F.col("dep_delay") / BAND_MINUTES)))
    return {
        "band": band.cast("string"),
        "carrier": F.col("carrier"),
        "origin": F.col("origin"),
        "dest": F.col("dest"),
        "route": F.concat("origin", F.lit("-"), "dest"),
    }


def _minutes_lost() -> Column:
    return F.col("arr_delay") - F.col("dep_delay")


def _shrunk_means(sums: DataFrame, name: str) -> DataFrame:
    """``level, effect``: the mean of every group, drawn to zero where groups differ by no more than chance.

    ``sums`` has the number of ``rows``, their ``total`` and the sum of their
    ``squares``. How much groups really differ is by what their means vary beyond
    the variance within them.
    """
    groups = sums.groupBy(F.col(name).alias("level")).agg(*(F.sum(c).alias(c) for c in ("rows", "total", "squares")))
    by_means = F.col("total") * F.col("total") / F.col("rows")
    rows, count, within, between = groups.agg(
        F.sum("rows"), F.count(F.lit(1)), F.sum(F.col("squares") - by_means), F.sum(by_means)
    ).first()
    noise = max(0.0, within) / (rows - count) if rows and rows > count else None
    real = max(0.0, between - count * noise) / rows if noise is not None else 0.0
    effect = F.col("total") / (F.col("rows") + F.lit(noise / real)) if real else F.lit(0.0)
    return groups.select("level", effect.alias("effect"))


def _without_effect(sums: DataFrame) -> DataFrame:
    """The sums after their ``effect``, if known, is taken off every row in them."""
    effect, rows, total = F.coalesce("effect", F.lit(0.0)), F.col("rows"), F.col("total")
    return sums.select(
        *EFFECTS,
        "rows",
        (total - rows * effect).alias("total"),
        (F.col("squares") - 2 * effect * total + rows * effect * effect).alias("squares"),
    )


def learn_forecast(f: DataFrame, path: str) -> None:
    """Learn from all operated flights with both delays known, and store the model in the new folder ``path``.

    The model is a small table for the mean loss and one for each effect.
    """
    spark = f.sparkSession
    known = f.where(operated() & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    grouped = known.select(*(level.alias(name) for name, level in _levels().items()), _minutes_lost().alias("lost"))
    staged = new_run_dir(spark, "forecast-sums")
    measures = F.count("lost").alias("rows"), F.sum("lost").alias("total"), F.sum(F.col("lost") ** 2).alias("squares")
    grouped.groupBy(*EFFECTS).agg(*measures).write.parquet(staged)
    sums = spark.read.parquet(staged)
    sums.agg((F.sum("total") / F.sum("rows")).alias("effect")).write.parquet(f"{path}/{_MEAN}")
    left = _without_effect(sums.withColumn("effect", F.lit(mean_loss(spark, path)).cast("double")))
    for name in EFFECTS:
        _shrunk_means(left, name).coalesce(1).write.parquet(f"{path}/{name}")
        left = _without_effect(left.join(_effects(spark, path, name), name, "left"))
    remove_own_path(spark, staged)


def _effects(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema("level string, effect double").parquet(f"{path}/{name}").withColumnRenamed("level", name)


def mean_loss(spark: SparkSession, path: str) -> float | None:
    """Minutes that the flights the model in ``path`` has learned from lost on average; None if there were none."""
    return spark.read.parquet(f"{path}/{_MEAN}").first().effect


def forecast_arrivals(f: DataFrame, path: str) -> DataFrame:
    """The flights with ``predicted_delay`` in minutes, by the model stored in ``path``.

    A group that the model has not seen has no effect. Where nothing was learned, or
    the departure delay is unknown, the forecast is NULL.
    """
    spark = f.sparkSession
    group, effect = (lambda name: f"_{name}_group"), (lambda name: f"_{name}_effect")
    told = f.withColumns({group(name): level for name, level in _levels().items()})
    total = F.col("dep_delay") + F.lit(mean_loss(spark, path)).cast("double")
    for name in EFFECTS:
        learned = _effects(spark, path, name).select(F.col(name).alias(group(name)), F.col("effect").alias(effect(name)))
        told = told.join(learned, group(name), "left")
        total = total + F.coalesce(effect(name), F.lit(0.0))
    return told.select(*f.columns, total.alias("predicted_delay"))


def forecast_errors(forecasts: DataFrame, path: str) -> DataFrame:
    """One row with the mean squared errors of two forecasts, over the ``flights`` whose arrival delay is known.

    ``model_error`` is that of ``predicted_delay``; ``plain_error`` is that of the
    departure delay plus the mean loss, which the model in ``path`` should beat.
    """
    plain = F.lit(mean_loss(forecasts.sparkSession, path)).cast("double")
    return forecasts.where("arr_delay IS NOT NULL AND predicted_delay IS NOT NULL").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg((F.col("arr_delay") - F.col("predicted_delay")) ** 2).alias("model_error"),
        F.avg((_minutes_lost() - plain) ** 2).alias("plain_error"),
    )
