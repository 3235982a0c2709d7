"""Jobs on the route network as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import network
from tarmac.plans.common import flights
from tarmac.sinks import store_table

TIMETABLE_PERIODS_SQL = """
WITH m AS (
  SELECT carrier, origin, dest, year(flight_date) * 12 + month(flight_date) AS n,
         min(flight_date) AS a, max(flight_date) AS b, count(*) AS c
  FROM flights GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN n = lag(n) OVER w + 1 THEN 0 ELSE 1 END AS begins
  FROM m WINDOW w AS (PARTITION BY carrier, origin, dest ORDER BY n)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY carrier, origin, dest ORDER BY n) AS period FROM starts)
SELECT carrier, origin, dest AS destination, min(a) AS valid_from, max(b) AS valid_to, CAST(sum(c) AS BIGINT) AS flights
FROM numbered GROUP BY carrier, origin, dest, period
"""


def airport_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airport with its weight in the whole route network."""
    return network.airport_importance(flights(spark, tables_dir))


def timetable_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each carrier kept up each route, stored as a table for lookups by date."""
    return store_table(spark, network.timetable_periods(flights(spark, tables_dir)), "timetable_periods")
