"""Mean delays per carrier, weekday, airport and route, and rankings of them.

A mean is the sum of known delays over their count (``avg`` skips NULL and
is NULL when nothing is known). The streaming rule instead counts an unknown
delay as on time, so every flight counts and the mean is never NULL.
Rankings put a NULL mean after every number and break ties on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import operated, padded_time, whole_minutes
from tarmac.operators.ranking import ranked, top_per_group


def mean_of(measure: str, missing: str = "skip") -> Column:
    """Mean of a delay column: ``skip`` ignores unknown values, ``zero`` counts them as 0."""
    if missing == "skip":
        return F.avg(measure)
    if missing == "zero":
        return F.avg(F.coalesce(F.col(measure), F.lit(0.0)))
    raise ValueError(f"missing must be 'skip' or 'zero', not {missing!r}")


def mean_delay(
    f: DataFrame,
    by: Sequence[Column | str],
    measure: str,
    missing: str = "skip",
    whole: bool = False,
    name: str = "mean_delay",
) -> DataFrame:
    """Mean ``measure`` of operated flights per group of ``by``.

    ``whole`` truncates the mean toward zero to a whole number (BIGINT).
    """
    m = mean_of(measure, missing)
    if whole:
        m = whole_minutes(m)
    return f.where(operated()).groupBy(*by).agg(m.alias(name))


def _ascending_mean(key: str) -> list[Column]:
    return [F.asc_nulls_last("mean_delay"), F.asc(key)]


def punctual_carriers(f: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with the lowest mean arrival delay of operated flights."""
    means = mean_delay(f, ["carrier"], "arr_delay")
    return ranked(means, _ascending_mean("carrier"), k)


def weekday_ranking(f: DataFrame, missing: str = "skip") -> DataFrame:
    """Weekdays (as stored) by ascending mean arrival delay of operated flights."""
    means = mean_delay(f, ["weekday"], "arr_delay", missing=missing)
    return ranked(means, _ascending_mean("weekday"))


def mean_delay_zero_filled(f: DataFrame) -> DataFrame:
    """Weekday ranking where an unknown arrival delay counts as on time."""
    return weekday_ranking(f, missing="zero")


def airport_carrier_delay(f: DataFrame, missing: str = "skip") -> DataFrame:
    """Mean departure delay in whole minutes per origin airport and carrier."""
    return mean_delay(f, [F.col("origin").alias("airport"), "carrier"], "dep_delay", missing, whole=True)


def airport_destination_delay(f: DataFrame, missing: str = "skip") -> DataFrame:
    """Mean departure delay in whole minutes per origin airport and destination."""
    by = [F.col("origin").alias("airport"), F.col("dest").alias("destination")]
    return mean_delay(f, by, "dep_delay", missing, whole=True)


def route_arrival_delay(f: DataFrame, missing: str = "skip") -> DataFrame:
    """Mean arrival delay in whole minutes per directed route."""
    by = [F.col("origin"), F.col("dest").alias("destination")]
    return mean_delay(f, by, "arr_delay", missing, whole=True)


def requested_airports(requests: DataFrame, column: str = "airport") -> DataFrame:
    """Distinct non-NULL airport codes of a request table, unchanged (no trimming)."""
    return requests.select(F.col(column).alias("airport")).where(F.col("airport").isNotNull()).distinct()


def requested_routes(requests: DataFrame) -> DataFrame:
    """Distinct (origin, destination) requests with no NULL field."""
    return (
        requests.select("origin", "destination")
        .where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .distinct()
    )


def _from_requested_airports(f: DataFrame, airports: DataFrame) -> DataFrame:
    wanted = requested_airports(airports)
    return f.join(wanted, f["origin"] == wanted["airport"], "left_semi")


def top_carriers_by_airport(f: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Per requested airport, up to k carriers by lowest mean departure delay from it."""
    f = _from_requested_airports(f, airports)
    means = mean_delay(f, [F.col("origin").alias("airport"), "carrier"], "dep_delay")
    out = top_per_group(means, ["airport"], _ascending_mean("carrier"), k)
    return out.select("airport", "rank", "carrier", "mean_delay")


def top_destinations_by_airport(f: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Per requested airport, up to k destinations by lowest mean departure delay to them."""
    f = _from_requested_airports(f, airports)
    means = mean_delay(f, [F.col("origin").alias("airport"), F.col("dest").alias("destination")], "dep_delay")
    out = top_per_group(means, ["airport"], _ascending_mean("destination"), k)
    return out.select("airport", "rank", "destination", "mean_delay")


def top_carriers_by_route(f: DataFrame, routes: DataFrame, k: int = 10) -> DataFrame:
    """Per requested directed route, up to k carriers by lowest mean arrival delay on it."""
    wanted = requested_routes(routes)
    f = f.join(
        wanted,
        (f["origin"] == wanted["origin"]) & (f["dest"] == wanted["destination"]),
        "left_semi",
    )
    means = mean_delay(f, ["origin", F.col("dest").alias("destination"), "carrier"], "arr_delay")
    out = top_per_group(means, ["origin", "destination"], _ascending_mean("carrier"), k)
    return out.select("origin", "destination", "rank", "carrier", "mean_delay")


def yearly_carrier_delay(f: DataFrame) -> DataFrame:
    """Per year of the flight date and carrier: operated flights, mean arrival delay, rank in the year."""
    per = (
        f.where(operated())
        .groupBy(F.year("flight_date").alias("year"), "carrier")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_delay"))
    )
    out = top_per_group(per, ["year"], _ascending_mean("carrier"))
    return out.select("year", "carrier", "flights", "mean_delay", "rank")


def carrier_cancellations(f: DataFrame) -> DataFrame:
    """All, cancelled and unknown-status flights per carrier and year of the flight date."""
    c = F.col("cancelled")
    return f.groupBy("carrier", F.year("flight_date").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(c == 1).alias("cancelled"),
        F.count_if(c.isNull() | ~c.isin(0, 1)).alias("unknown"),
    )


def hourly_departure_delay(f: DataFrame) -> DataFrame:
    """Operated flights and their mean departure delay per scheduled hour of departure.

    Times that are not one to four digits, or give an hour above 23 or minutes
    above 59 after padding, are left out.
    """
    t = padded_time("dep_time")
    hour = F.substring(t, 1, 2).cast("int")
    minute = F.substring(t, 3, 2).cast("int")
    valid = t.rlike(r"^[0-9]{4}$") & (hour <= 23) & (minute <= 59)
    timed = f.where(operated()).select(F.when(valid, hour).alias("hour"), "dep_delay").where(F.col("hour").isNotNull())
    return timed.groupBy("hour").agg(F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("mean_delay"))


def late_arrival_share(f: DataFrame, minutes: float = 15) -> DataFrame:
    """Share of flights arriving ``minutes`` or more late, per carrier and month of the flight date.

    A flight of unknown arrival delay counts in ``flights`` only.
    """
    counts = (
        f.where(operated())
        .groupBy("carrier", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("arr_delay").alias("known"),
            F.count_if(F.col("arr_delay") >= minutes).alias("late"),
        )
    )
    return counts.withColumn("late_share", F.when(F.col("known") > 0, F.col("late") / F.col("known")))


def carrier_route_punctuality_trend(f: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier, route and year, and its change from the year before.

    The change is NULL unless both years have a known mean; a year without
    flights is not bridged.
    """
    route = ["carrier", "origin", "destination"]
    means = (
        f.where(operated())
        .groupBy("carrier", "origin", F.col("dest").alias("destination"), F.year("flight_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_delay"))
    )
    by_year = Window.partitionBy(*route).orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    change = F.when(follows, F.col("mean_delay") - F.lag("mean_delay").over(by_year))
    return means.withColumn("change", change)


def airport_excess_delay(f: DataFrame, days: int = 28) -> DataFrame:
    """Mean departure delay per airport and date against the airport's level of the ``days`` before.

    Each flight of the earlier dates weighs the same; the date itself is left
    out. Flights are reduced to one row per airport and date before the window.
    """
    daily = (
        f.where(operated())
        .groupBy(F.col("origin").alias("airport"), "flight_date")
        .agg(F.count(F.lit(1)).alias("flights"), F.count("dep_delay").alias("known"), F.sum("dep_delay").alias("delay"))
    )
    before = Window.partitionBy("airport").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    usual = F.sum("delay").over(before) / F.nullif(F.sum("known").over(before), F.lit(0))
    return daily.select(
        "airport",
        "flight_date",
        "flights",
        (F.col("delay") / F.nullif(F.col("known"), F.lit(0))).alias("mean_delay"),
        usual.alias("usual_delay"),
    ).withColumn("excess", F.col("mean_delay") - F.col("usual_delay"))
