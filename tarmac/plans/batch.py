"""Batch jobs: airport traffic, mean delays and rankings.

Each job reads the flight table (and, for lookups, a request table) from a
folder of Parquet tables. Jobs whose answer is kept for later readers store
it as a named table or publish it as a keyed serving table.

The ``*_SQL`` constants state each answer in plain SQL over the same tables
(``flights``, ``airport_requests``, ``route_requests``). They are written in
the direct form (join the departure and arrival counts, etc.) so that a test
comparing them with the Spark plans also checks the one-scan rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import approx, delays, traffic
from tarmac.plans.common import flights, read_table
from tarmac.sinks import lookup, publish, store_table
from tarmac.workspace import table_path

# ---------------------------------------------------------------- traffic

BUSIEST_AIRPORTS_SQL = """
WITH op AS (SELECT * FROM flights WHERE cancelled = 0),
dep AS (SELECT origin AS airport, count(*) AS n FROM op GROUP BY origin),
arr AS (SELECT dest AS airport, count(*) AS n FROM op GROUP BY dest)
SELECT dep.airport AS airport, CAST(dep.n + arr.n AS BIGINT) AS total
FROM dep JOIN arr ON dep.airport = arr.airport
ORDER BY total DESC, airport ASC
LIMIT 10
"""


def busiest_airports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest airports by operated departures plus arrivals, stored as a table."""
    stored = store_table(spark, traffic.busiest_airports(flights(spark, tables_dir)), "busiest_airports")
    return stored.orderBy(F.desc("total"), F.asc("airport"))


AIRPORT_POPULARITY_SQL = """
WITH op AS (SELECT * FROM flights WHERE cancelled = 0),
dep AS (SELECT origin AS airport, count(*) AS n FROM op GROUP BY origin),
arr AS (SELECT dest AS airport, count(*) AS n FROM op GROUP BY dest)
SELECT dep.airport AS airport, CAST(dep.n + arr.n AS BIGINT) AS popularity
FROM dep JOIN arr ON dep.airport = arr.airport
ORDER BY popularity DESC, airport ASC
"""


def airport_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airport with operated departures and arrivals, ranked by their sum."""
    return traffic.airport_popularity(flights(spark, tables_dir))


AIRPORT_TRAFFIC_SQL = """
WITH op AS (SELECT * FROM flights WHERE cancelled = 0),
dep AS (SELECT origin AS airport, count(*) AS n FROM op GROUP BY origin),
arr AS (SELECT dest AS airport, count(*) AS n FROM op GROUP BY dest)
SELECT coalesce(dep.airport, arr.airport) AS airport,
       CAST(coalesce(dep.n, 0) AS BIGINT) AS departures,
       CAST(coalesce(arr.n, 0) AS BIGINT) AS arrivals
FROM dep FULL OUTER JOIN arr ON dep.airport = arr.airport
"""


def airport_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operated departures and arrivals of every airport seen in either role."""
    return traffic.airport_traffic(flights(spark, tables_dir))


MONTHLY_AIRPORT_TRAFFIC_SQL = """
WITH op AS (SELECT origin, dest, CAST(year(flight_date) AS INTEGER) AS year,
                   CAST(month(flight_date) AS INTEGER) AS month
            FROM flights WHERE cancelled = 0),
dep AS (SELECT origin AS airport, year, month, count(*) AS n FROM op GROUP BY ALL),
arr AS (SELECT dest AS airport, year, month, count(*) AS n FROM op GROUP BY ALL)
SELECT coalesce(dep.airport, arr.airport) AS airport,
       coalesce(dep.year, arr.year) AS year,
       coalesce(dep.month, arr.month) AS month,
       CAST(coalesce(dep.n, 0) AS BIGINT) AS departures,
       CAST(coalesce(arr.n, 0) AS BIGINT) AS arrivals
FROM dep FULL OUTER JOIN arr
  ON dep.airport = arr.airport AND dep.year = arr.year AND dep.month = arr.month
"""


def monthly_airport_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operated departures and arrivals per airport and calendar month."""
    return traffic.monthly_airport_traffic(flights(spark, tables_dir))


ROUTE_TRAFFIC_SQL = """
SELECT origin, dest AS destination,
       CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE cancelled = 0) AS BIGINT) AS operated,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled
FROM flights GROUP BY origin, dest
"""


def route_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All, operated and cancelled flights per directed route."""
    return traffic.route_traffic(flights(spark, tables_dir))


# ---------------------------------------------------------------- delays

PUNCTUAL_CARRIERS_SQL = """
SELECT carrier, sum(arr_delay) / count(arr_delay) AS mean_delay
FROM flights WHERE cancelled = 0
GROUP BY carrier
ORDER BY mean_delay ASC NULLS LAST, carrier ASC
LIMIT 10
"""


def punctual_carriers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten carriers with the lowest mean arrival delay, stored as a table."""
    stored = store_table(spark, delays.punctual_carriers(flights(spark, tables_dir)), "punctual_carriers")
    return stored.orderBy(F.asc_nulls_last("mean_delay"), F.asc("carrier"))


WEEKDAY_RANKING_SQL = """
SELECT weekday, sum(arr_delay) / count(arr_delay) AS mean_delay
FROM flights WHERE cancelled = 0
GROUP BY weekday
ORDER BY mean_delay ASC NULLS LAST, weekday ASC
"""


def weekday_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays by mean arrival delay, stored as a table."""
    stored = store_table(spark, delays.weekday_ranking(flights(spark, tables_dir)), "weekday_ranking")
    return stored.orderBy(F.asc_nulls_last("mean_delay"), F.asc("weekday"))


MEAN_DELAY_ZERO_FILLED_SQL = """
SELECT weekday, sum(coalesce(arr_delay, 0)) / count(*) AS mean_delay
FROM flights WHERE cancelled = 0
GROUP BY weekday
ORDER BY mean_delay ASC, weekday ASC
"""


def mean_delay_zero_filled_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday mean arrival delay with unknown delays counted as on time."""
    return delays.mean_delay_zero_filled(flights(spark, tables_dir))


AIRPORT_CARRIER_DELAY_SQL = """
SELECT origin AS airport, carrier,
       CAST(trunc(sum(dep_delay) / count(dep_delay)) AS BIGINT) AS mean_delay
FROM flights WHERE cancelled = 0
GROUP BY origin, carrier
"""

SERVING_BUCKETS = 16


def airport_carrier_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per origin and carrier, published as a keyed serving table."""
    result = delays.airport_carrier_delay(flights(spark, tables_dir))
    path = table_path(spark, "airport_carrier_delay")
    return publish(spark, result, path, ["airport", "carrier"], SERVING_BUCKETS)


AIRPORT_DESTINATION_DELAY_SQL = """
SELECT origin AS airport, dest AS destination,
       CAST(trunc(sum(dep_delay) / count(dep_delay)) AS BIGINT) AS mean_delay
FROM flights WHERE cancelled = 0
GROUP BY origin, dest
"""


def airport_destination_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per origin and destination, published as a keyed serving table."""
    result = delays.airport_destination_delay(flights(spark, tables_dir))
    path = table_path(spark, "airport_destination_delay")
    return publish(spark, result, path, ["airport", "destination"], SERVING_BUCKETS)


ROUTE_ARRIVAL_DELAY_SQL = """
SELECT origin, dest AS destination,
       CAST(trunc(sum(arr_delay) / count(arr_delay)) AS BIGINT) AS mean_delay
FROM flights WHERE cancelled = 0
GROUP BY origin, dest
"""


def route_arrival_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay per directed route, published as a keyed serving table."""
    result = delays.route_arrival_delay(flights(spark, tables_dir))
    path = table_path(spark, "route_arrival_delay")
    return publish(spark, result, path, ["origin", "destination"], SERVING_BUCKETS)


ROUTE_DELAY_LOOKUP_SQL = """
WITH r AS (
  SELECT origin, dest AS destination,
         CAST(trunc(sum(arr_delay) / count(arr_delay)) AS BIGINT) AS mean_delay
  FROM flights WHERE cancelled = 0 GROUP BY origin, dest)
SELECT r.* FROM r
WHERE EXISTS (SELECT 1 FROM route_requests q
              WHERE q.origin = r.origin AND q.destination = r.destination)
"""


def route_delay_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested routes answered by key from the published route arrival-delay table."""
    route_arrival_delay_job(spark, tables_dir)
    requests = read_table(spark, tables_dir, "route_requests")
    path = table_path(spark, "route_arrival_delay")
    return lookup(spark, path, requests, ["origin", "destination"], SERVING_BUCKETS)


TOP_CARRIERS_BY_AIRPORT_SQL = """
WITH m AS (
  SELECT origin AS airport, carrier, sum(dep_delay) / count(dep_delay) AS mean_delay
  FROM flights
  WHERE cancelled = 0 AND origin IN (SELECT airport FROM airport_requests WHERE airport IS NOT NULL)
  GROUP BY origin, carrier),
r AS (
  SELECT airport, CAST(row_number() OVER (PARTITION BY airport
           ORDER BY mean_delay ASC NULLS LAST, carrier ASC) AS INTEGER) AS rank,
         carrier, mean_delay
  FROM m)
SELECT * FROM r WHERE rank <= 10
"""


def top_carriers_by_airport_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten carriers per requested airport by lowest mean departure delay."""
    requests = read_table(spark, tables_dir, "airport_requests")
    return delays.top_carriers_by_airport(flights(spark, tables_dir), requests)


TOP_DESTINATIONS_BY_AIRPORT_SQL = """
WITH m AS (
  SELECT origin AS airport, dest AS destination, sum(dep_delay) / count(dep_delay) AS mean_delay
  FROM flights
  WHERE cancelled = 0 AND origin IN (SELECT airport FROM airport_requests WHERE airport IS NOT NULL)
  GROUP BY origin, dest),
r AS (
  SELECT airport, CAST(row_number() OVER (PARTITION BY airport
           ORDER BY mean_delay ASC NULLS LAST, destination ASC) AS INTEGER) AS rank,
         destination, mean_delay
  FROM m)
SELECT * FROM r WHERE rank <= 10
"""


def top_destinations_by_airport_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten destinations per requested airport by lowest mean departure delay."""
    requests = read_table(spark, tables_dir, "airport_requests")
    return delays.top_destinations_by_airport(flights(spark, tables_dir), requests)


TOP_CARRIERS_BY_ROUTE_SQL = """
WITH m AS (
  SELECT f.origin, f.dest AS destination, f.carrier,
         sum(f.arr_delay) / count(f.arr_delay) AS mean_delay
  FROM flights f
  WHERE f.cancelled = 0 AND EXISTS (
    SELECT 1 FROM route_requests q WHERE q.origin = f.origin AND q.destination = f.dest)
  GROUP BY f.origin, f.dest, f.carrier),
r AS (
  SELECT origin, destination,
         CAST(row_number() OVER (PARTITION BY origin, destination
           ORDER BY mean_delay ASC NULLS LAST, carrier ASC) AS INTEGER) AS rank,
         carrier, mean_delay
  FROM m)
SELECT * FROM r WHERE rank <= 10
"""


def top_carriers_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten carriers per requested route by lowest mean arrival delay."""
    requests = read_table(spark, tables_dir, "route_requests")
    return delays.top_carriers_by_route(flights(spark, tables_dir), requests)


YEARLY_CARRIER_DELAY_SQL = """
WITH m AS (
  SELECT CAST(year(flight_date) AS INTEGER) AS year, carrier,
         CAST(count(*) AS BIGINT) AS flights,
         sum(arr_delay) / count(arr_delay) AS mean_delay
  FROM flights WHERE cancelled = 0 GROUP BY ALL)
SELECT year, carrier, flights, mean_delay,
       CAST(row_number() OVER (PARTITION BY year ORDER BY mean_delay ASC NULLS LAST, carrier ASC)
            AS INTEGER) AS rank
FROM m
"""


def yearly_carrier_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and carrier: operated flights, mean arrival delay and rank in the year."""
    return delays.yearly_carrier_delay(flights(spark, tables_dir))


CARRIER_CANCELLATIONS_SQL = """
SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE cancelled IS NULL OR cancelled NOT IN (0, 1)) AS BIGINT) AS unknown
FROM flights GROUP BY ALL
"""


def carrier_cancellations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All, cancelled and unknown-status flights per carrier and year."""
    return delays.carrier_cancellations(flights(spark, tables_dir))


HOURLY_DEPARTURE_DELAY_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(dep_time, '[0-9]{1,4}') THEN lpad(dep_time, 4, '0') END AS p,
         dep_delay
  FROM flights WHERE cancelled = 0),
h AS (
  SELECT CAST(substr(p, 1, 2) AS INTEGER) AS hour, CAST(substr(p, 3, 2) AS INTEGER) AS minute, dep_delay
  FROM t WHERE p IS NOT NULL)
SELECT hour, CAST(count(*) AS BIGINT) AS flights, sum(dep_delay) / count(dep_delay) AS mean_delay
FROM h WHERE hour <= 23 AND minute <= 59
GROUP BY hour
"""


def hourly_departure_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operated flights and mean departure delay per scheduled hour."""
    return delays.hourly_departure_delay(flights(spark, tables_dir))


# ---------------------------------------------------------------- approximate


def approx_busiest_airports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest airports by operated departures plus arrivals, error-bounded totals."""
    return approx.approx_busiest_airports(flights(spark, tables_dir))


def approx_distinct_destinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct destinations of operated flights per origin airport."""
    return approx.approx_distinct_destinations(flights(spark, tables_dir))


def approx_route_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile arrival delay per directed route."""
    return approx.approx_route_delay_quantiles(flights(spark, tables_dir))


LATE_ARRIVAL_SHARE_SQL = """
SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS flights, count(arr_delay) AS known, count(*) FILTER (arr_delay >= 15) AS late,
       count(*) FILTER (arr_delay >= 15) / nullif(count(arr_delay), 0) AS late_share
FROM flights WHERE cancelled = 0 GROUP BY ALL
"""


def late_arrival_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of operated flights arriving 15 or more minutes late, per carrier and month."""
    return delays.late_arrival_share(flights(spark, tables_dir))


CARRIER_ROUTE_PUNCTUALITY_TREND_SQL = """
WITH y AS (
  SELECT carrier, origin, dest AS destination, CAST(year(flight_date) AS INTEGER) AS year,
         count(*) AS flights, avg(arr_delay) AS mean_delay
  FROM flights WHERE cancelled = 0 GROUP BY ALL)
SELECT y.*, y.mean_delay - b.mean_delay AS change
FROM y LEFT JOIN y AS b ON b.carrier IS NOT DISTINCT FROM y.carrier AND b.origin IS NOT DISTINCT FROM y.origin
  AND b.destination IS NOT DISTINCT FROM y.destination AND b.year = y.year - 1
"""


def carrier_route_punctuality_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrival delay per carrier, route and year, and its change from the year before."""
    return delays.carrier_route_punctuality_trend(flights(spark, tables_dir))


AIRPORT_EXCESS_DELAY_SQL = """
WITH d AS (
  SELECT origin AS airport, flight_date, count(*) AS flights, count(dep_delay) AS known, sum(dep_delay) AS delay
  FROM flights WHERE cancelled = 0 GROUP BY ALL),
u AS (
  SELECT d.airport, d.flight_date, sum(b.delay) / nullif(sum(b.known), 0) AS usual_delay
  FROM d JOIN d AS b ON b.airport IS NOT DISTINCT FROM d.airport
    AND b.flight_date BETWEEN d.flight_date - 28 AND d.flight_date - 1
  GROUP BY ALL)
SELECT d.airport, d.flight_date, flights, delay / nullif(known, 0) AS mean_delay, usual_delay,
       delay / nullif(known, 0) - usual_delay AS excess
FROM d LEFT JOIN u ON u.airport IS NOT DISTINCT FROM d.airport AND u.flight_date = d.flight_date
"""


def airport_excess_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean departure delay per airport and date against the four weeks before."""
    return delays.airport_excess_delay(flights(spark, tables_dir))
