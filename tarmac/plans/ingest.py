"""Ingest and interchange jobs: archives, flight lines and daily folders."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.common import flights, read_table
from tarmac.sources import archives as arc
from tarmac.sources import lines, tables
from tarmac.streaming import deliveries
from tarmac.streaming.delay_tables import import_delays, read_delays
from tarmac.workspace import new_run_dir

REGISTERED_TABLE = "flights_daily"


def _ingest(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    out = new_run_dir(spark, "ingest")
    flights_root, rejects_root = f"{out}/flights", f"{out}/rejects"
    arc.ingest_archives(read_table(spark, tables_dir, "archives"), flights_root, rejects_root)
    return flights_root, rejects_root


def ingest_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unzip every archive into daily folders of flight lines; return the written rows as text."""
    flights_root, _ = _ingest(spark, tables_dir)
    return arc.read_raw_daily_files(spark, flights_root)


def ingest_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejects table written beside the ingested flight table."""
    _, rejects_root = _ingest(spark, tables_dir)
    return spark.read.parquet(rejects_root)


def archive_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly archives found, with their declared month and record counts."""
    return arc.manifest(arc.read_archives(read_table(spark, tables_dir, "archives")))


def import_archive_folder_job(spark: SparkSession, tree: str) -> DataFrame:
    """Import the archives below a folder, and tell what every day from 1988 to 2008 now holds."""
    home = new_run_dir(spark, "imported-archives")
    deliveries.import_archive_tree(spark, tree, home)
    return deliveries.imported_days(spark, home, datetime.date(1988, 1, 1), datetime.date(2008, 12, 31))


def incremental_delay_tables_job(spark: SparkSession, tree: str, per_batch: int | None = None) -> DataFrame:
    """Import the archives below a folder batch by batch into the three served delay tables."""
    home = new_run_dir(spark, "delays-from-archives")
    import_delays(spark, tree, home, per_batch=per_batch)
    return read_delays(spark, home)


# Number pattern of a flight line field (surrounding spaces allowed).
_NUM = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

_JUDGED_LINES_SQL = (
    r"""
WITH l AS (
  SELECT file, line_no, value, string_split(value, ',') AS f FROM flight_lines
  WHERE value <> 'END' AND value <> ''),
n AS (
  SELECT *,
    len(f) >= 13 AS enough,
    [TRY_CAST(trim(f[i]) AS DOUBLE) FOR i IN [1, 2, 3, 4, 13]] AS nums,
    [coalesce(regexp_full_match(f[i], NUM), false) FOR i IN [1, 2, 3, 4, 13]] AS numeric,
    trim(f[10]) = '' OR regexp_full_match(f[10], NUM) AS dep_ok,
    trim(f[12]) = '' OR regexp_full_match(f[12], NUM) AS arr_ok
  FROM l),
j AS (
  SELECT *,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(nums[1] AS BIGINT), TRY_CAST(nums[2] AS BIGINT),
                    TRY_CAST(nums[3] AS BIGINT)) AS DATE) AS fd,
    CASE WHEN NOT enough THEN 'too_few_fields'
         WHEN NOT list_bool_and(numeric) OR NOT list_bool_and([v = floor(v) FOR v IN nums])
              OR NOT coalesce(dep_ok, false) OR NOT coalesce(arr_ok, false) THEN 'bad_number'
         WHEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(nums[1] AS BIGINT), TRY_CAST(nums[2] AS BIGINT),
                              TRY_CAST(nums[3] AS BIGINT)) AS DATE) IS NULL THEN 'bad_date'
    END AS reason
  FROM n)
"""
).replace("NUM", _NUM)

DECODE_FLIGHT_LINES_SQL = (
    _JUDGED_LINES_SQL
    + r"""
SELECT CAST(nums[1] AS INTEGER) AS year, CAST(nums[2] AS INTEGER) AS month, CAST(nums[3] AS INTEGER) AS day,
       CAST(nums[4] AS INTEGER) AS weekday, f[5] AS carrier, f[6] AS flight_num, f[7] AS origin, f[8] AS dest,
       CASE WHEN trim(f[9]) = '' THEN NULL WHEN regexp_full_match(f[9], '[0-9]{1,4}') THEN lpad(f[9], 4, '0')
            ELSE f[9] END AS dep_time,
       CASE WHEN trim(f[10]) = '' THEN NULL ELSE CAST(trim(f[10]) AS DOUBLE) END AS dep_delay,
       CASE WHEN trim(f[11]) = '' THEN NULL WHEN regexp_full_match(f[11], '[0-9]{1,4}') THEN lpad(f[11], 4, '0')
            ELSE f[11] END AS arr_time,
       CASE WHEN trim(f[12]) = '' THEN NULL ELSE CAST(trim(f[12]) AS DOUBLE) END AS arr_delay,
       CAST(nums[5] AS INTEGER) AS cancelled, fd AS flight_date
FROM j WHERE reason IS NULL
"""
)

FLIGHT_LINE_REJECTS_SQL = _JUDGED_LINES_SQL + "SELECT file, line_no, value, reason FROM j WHERE reason IS NOT NULL\n"


def decode_flight_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flights of every decodable flight line."""
    return lines.decode_flight_lines(read_table(spark, tables_dir, "flight_lines"))


def flight_line_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight line that cannot be decoded, with the first reason."""
    return lines.flight_line_rejects(read_table(spark, tables_dir, "flight_lines"))


ENCODE_FLIGHT_LINES_SQL = """
SELECT flight_date,
       concat_ws(',',
         coalesce(CAST(year AS VARCHAR), ''), coalesce(CAST(month AS VARCHAR), ''),
         coalesce(CAST(day AS VARCHAR), ''), coalesce(CAST(weekday AS VARCHAR), ''),
         coalesce(carrier, ''), coalesce(flight_num, ''), coalesce(origin, ''), coalesce(dest, ''),
         coalesce(dep_time, ''), coalesce(printf('%.2f', dep_delay), ''),
         coalesce(arr_time, ''), coalesce(printf('%.2f', arr_delay), ''),
         coalesce(printf('%.2f', CAST(cancelled AS DOUBLE)), '')) AS value
FROM flights
"""


def encode_flight_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight rendered as a thirteen-field flight line."""
    return lines.encode_flight_lines(flights(spark, tables_dir))


WRITE_DAILY_FILES_SQL = "SELECT * FROM flights"


def write_daily_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flight table as daily folders and read it back typed."""
    root = new_run_dir(spark, "daily-files")
    tables.write_daily_files(flights(spark, tables_dir), root)
    return tables.read_daily_files(spark, root)


REGISTER_FLIGHTS_SQL = "SELECT flight_date, CAST(count(*) AS BIGINT) AS flights FROM flights GROUP BY flight_date"


def register_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily folders, register them as a partitioned table, and count rows per discovered date."""
    root = new_run_dir(spark, "daily-files")
    tables.write_daily_files(flights(spark, tables_dir), root)
    registered = tables.register_flights(spark, REGISTERED_TABLE, root)
    return tables.partition_counts(registered)


def flights_in_range_of(spark: SparkSession, root: str) -> DataFrame:
    """Flights of a daily-folder table from 2007-12-15 to 2008-01-15, inclusive."""
    return tables.flights_in_range(spark, root, datetime.date(2007, 12, 15), datetime.date(2008, 1, 15))


FLIGHTS_IN_RANGE_SQL = (
    "SELECT * FROM flights WHERE flight_date BETWEEN DATE '2007-12-15' AND DATE '2008-01-15'"
)
