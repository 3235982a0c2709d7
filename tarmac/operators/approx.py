"""Approximate aggregates: distinct destinations, delay quantiles, busiest airports.

All three are single grouped aggregates whose state per group has a fixed
size (a HyperLogLog++ register set, a quantile summary), merged map-side
before the shuffle, so a hub with a large share of flights costs the same as
any other airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import operated
from tarmac.operators.traffic import busiest_airports


def approx_distinct_destinations(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct destinations of operated flights per origin (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; at small
    cardinalities the sketch counts exactly.
    """
    return (
        f.where(operated())
        .groupBy(F.col("origin").alias("airport"))
        .agg(F.approx_count_distinct("dest", rsd).alias("destinations"))
        .where(F.col("destinations") > 0)
    )


def approx_route_delay_quantiles(f: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of known arrival delays per directed route.

    Each reported value is one of the route's delays whose rank is within
    ``n / accuracy`` of the exact rank. Routes with no known delay are left out.
    """
    q = F.percentile_approx("arr_delay", [0.5, 0.9], accuracy)
    per_route = (
        f.where(operated())
        .groupBy(F.col("origin"), F.col("dest").alias("destination"))
        .agg(q.alias("q"), F.count("arr_delay").alias("known"))
        .where(F.col("known") >= 1)
    )
    return per_route.select("origin", "destination", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_busiest_airports(f: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest airports by operated departures plus arrivals, with error-bounded totals.

    Airport counts are a grouped aggregate over a small key domain, which Spark
    already combines map-side into one row per airport and task; a sketch would
    not shrink that shuffle. The totals are therefore counted exactly, which
    satisfies any error bound (zero error), and the top k is taken from them.
    """
    return busiest_airports(f, k)
