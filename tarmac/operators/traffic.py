"""Airport and route traffic counts.

Departures and arrivals are counted in one scan: each flight becomes two
airport visits (origin as a departure, destination as an arrival) and one
grouped aggregate sums both roles. Partial aggregation runs before the
shuffle, so a hub airport with a large share of flights costs one row per
task, not one row per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import operated
from tarmac.operators.ranking import ranked


def airport_visits(f: DataFrame, *extra: str) -> DataFrame:
    """Two rows per flight: ``airport, departures, arrivals`` with a 0/1 flag per role.

    ``extra`` columns of the flight are carried to both rows.
    """
    keep = [F.col(c) for c in extra]
    visits = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals"), *keep),
        F.struct(F.col("dest").alias("airport"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals"), *keep),
    )
    return f.select(F.inline(visits))


def airport_traffic(
    f: DataFrame,
    include_cancelled: bool = False,
    require_both: bool = False,
) -> DataFrame:
    """Departures and arrivals per airport code.

    By default only operated flights count. ``require_both`` keeps only airports
    with at least one departure and one arrival.
    """
    if not include_cancelled:
        f = f.where(operated())
    out = (
        airport_visits(f.select("origin", "dest"))
        .where(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(F.sum("departures").cast("long").alias("departures"), F.sum("arrivals").cast("long").alias("arrivals"))
    )
    if require_both:
        out = out.where((F.col("departures") > 0) & (F.col("arrivals") > 0))
    return out


def airport_popularity(f: DataFrame) -> DataFrame:
    """Airports with both operated departures and arrivals, by their sum, busiest first."""
    t = airport_traffic(f, require_both=True)
    out = t.select("airport", (F.col("departures") + F.col("arrivals")).alias("popularity"))
    return ranked(out, [F.desc("popularity"), F.asc("airport")])


def busiest_airports(f: DataFrame, k: int = 10) -> DataFrame:
    """The k airports with most operated departures plus arrivals, among airports with both."""
    t = airport_traffic(f, require_both=True)
    out = t.select("airport", (F.col("departures") + F.col("arrivals")).alias("total"))
    return ranked(out, [F.desc("total"), F.asc("airport")], k)


def monthly_airport_traffic(f: DataFrame) -> DataFrame:
    """Operated departures and arrivals per airport and calendar month of the flight date."""
    f = f.where(operated()).select(
        "origin",
        "dest",
        F.year("flight_date").alias("year"),
        F.month("flight_date").alias("month"),
    )
    return (
        airport_visits(f, "year", "month")
        .where(F.col("airport").isNotNull())
        .groupBy("airport", "year", "month")
        .agg(F.sum("departures").cast("long").alias("departures"), F.sum("arrivals").cast("long").alias("arrivals"))
    )


def route_traffic(f: DataFrame) -> DataFrame:
    """All, operated and cancelled flight counts per directed route.

    A NULL or unexpected cancelled flag counts only in ``flights``.
    """
    return f.groupBy(F.col("origin"), F.col("dest").alias("destination")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled") == 0).alias("operated"),
        F.count_if(F.col("cancelled") == 1).alias("cancelled"),
    )
