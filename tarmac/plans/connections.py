"""Connection jobs: what can be reached in a day, and which connections are missed.

The ``*_SQL`` constants state the answers by listing trips and pairs of flights,
which the jobs never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import connections
from tarmac.plans.common import flights

# Operated flights with scheduled times in minutes of the day.
_TIMED_SQL = """
timed AS (
  SELECT *, CAST(d[1:2] AS INTEGER) * 60 + CAST(d[3:4] AS INTEGER) AS departs,
         CAST(a[1:2] AS INTEGER) * 60 + CAST(a[3:4] AS INTEGER) AS arrives
  FROM (SELECT *, CASE WHEN regexp_full_match(dep_time, '[0-9]{1,4}') THEN lpad(dep_time, 4, '0') END AS d,
               CASE WHEN regexp_full_match(arr_time, '[0-9]{1,4}') THEN lpad(arr_time, 4, '0') END AS a
        FROM flights WHERE cancelled = 0)
  WHERE regexp_full_match(d, '([01][0-9]|2[0-3])[0-5][0-9]') AND regexp_full_match(a, '([01][0-9]|2[0-3])[0-5][0-9]'))"""

SAME_DAY_REACH_SQL = (
    "WITH RECURSIVE "
    + _TIMED_SQL
    + """,
legs AS (SELECT DISTINCT flight_date, origin, dest, departs, arrives FROM timed WHERE arrives >= departs),
trips AS (
  SELECT flight_date, origin, dest, arrives FROM legs
  UNION
  SELECT t.flight_date, t.origin, l.dest, l.arrives
  FROM trips t JOIN legs l ON l.flight_date = t.flight_date AND l.origin = t.dest AND l.departs >= t.arrives + 30)
SELECT a.airport, a.flight_date, a.direct, b.reachable
FROM (SELECT origin AS airport, flight_date, count(DISTINCT dest) FILTER (dest <> origin) AS direct
      FROM legs GROUP BY ALL) a
JOIN (SELECT origin AS airport, flight_date, count(DISTINCT dest) FILTER (dest <> origin) AS reachable
      FROM trips GROUP BY ALL) b ON a.airport = b.airport AND a.flight_date = b.flight_date
"""
)

MISSED_CONNECTIONS_SQL = (
    "WITH "
    + _TIMED_SQL
    + """,
f AS (
  SELECT *, (flight_date - DATE '1970-01-01') * 1440 + departs AS leaves,
         (flight_date - DATE '1970-01-01') * 1440 + arrives + CASE WHEN arrives < departs THEN 1440 ELSE 0 END AS lands
  FROM timed)
SELECT a.dest AS airport, a.carrier, count(*) AS connections,
       count(*) FILTER (a.lands + a.arr_delay > b.leaves + b.dep_delay) AS missed,
       count(*) FILTER (a.lands + a.arr_delay > b.leaves + b.dep_delay) / count(*) AS missed_share
FROM f a JOIN f b ON a.dest = b.origin AND a.carrier = b.carrier AND b.leaves BETWEEN a.lands + 30 AND a.lands + 120
WHERE a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL
GROUP BY a.dest, a.carrier
"""
)


def same_day_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every airport and date, the other airports reached directly and by any chain of flights."""
    return connections.same_day_reach(flights(spark, tables_dir))


def missed_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every airport and carrier, scheduled connections between its own flights, and those missed through delay."""
    return connections.missed_connections(flights(spark, tables_dir))
