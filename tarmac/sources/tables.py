"""The date-partitioned flight table as daily folders of flight lines.

Layout: ``<root>/date=YYYY-MM-DD/part-*`` holding headerless comma-separated
lines of thirteen fields; the flight date lives only in the folder name. A
field is quoted only when it needs it, so a comma, a quote or a line break in
a field comes back as it was. NULL is an empty field, empty text a quoted one.

Writing replaces only the dates being written (dynamic partition overwrite),
so a rerun over the same input leaves the same folders. Reading always passes
an explicit schema and filters on the date folder, so a date range prunes
whole partitions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import exact_decimals, two_decimals
from tarmac.schema import DAILY_FILE_SCHEMA, FLIGHT_COLUMNS, LINE_FIELDS
from tarmac.workspace import folder_names

DATE_PARTITION = "date"

# Dates are dealt into this many groups. A group too large for one task is spread over several, which then
# all write a file for each of its dates, so groups hold few dates. Spark joins small groups into larger tasks,
# and knows the exact size of groups only up to this number.
DATE_GROUPS = 2000

CSV_FORMAT = {"sep": ",", "header": "false", "quote": '"', "escape": '"', "lineSep": "\n"}
# Outer spaces belong to a field. NULL is written as nothing and empty text as two quotes.
CSV_WRITE = {**CSV_FORMAT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A NULL marker that no field holds keeps quoted empty text apart from an empty field.
CSV_READ = {**CSV_FORMAT, "multiLine": "true", "nullValue": "\u0001"}


def write_by_date(rows: DataFrame, root: str) -> None:
    """Write the thirteen fields of ``rows`` into folders ``date=YYYY-MM-DD``, replacing those dates.

    Each date goes to one task and so to one file, whatever number of tasks the
    rows come from. Only where dates are so busy that a task would have too much
    to write does Spark spread them over several.
    """
    (
        rows.select(*LINE_FIELDS, DATE_PARTITION)
        .hint("rebalance", DATE_GROUPS, DATE_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE)
        .partitionBy(DATE_PARTITION)
        .csv(root)
    )


def write_daily_files(f: DataFrame, root: str) -> None:
    """Write typed flights as daily folders of thirteen-field lines."""
    numbers = {name: exact_decimals(name) for name in ("dep_delay", "arr_delay")}
    rows = f.withColumns({**numbers, "cancelled": two_decimals("cancelled")})
    write_by_date(rows.withColumnRenamed("flight_date", DATE_PARTITION), root)


def read_daily_files(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Typed flights of a daily-folder table; ``flight_date`` comes from the folder name.

    ``folders`` names the date folders to look into (None: all).
    """
    paths = root if folders is None else [f"{root}/{name}" for name in folders]
    raw = spark.read.schema(DAILY_FILE_SCHEMA).options(**CSV_READ, basePath=root).csv(paths)
    named = raw.withColumn("cancelled", F.col("cancelled").cast("int")).withColumnRenamed(DATE_PARTITION, "flight_date")
    return named.select(*FLIGHT_COLUMNS)


def flights_in_range(
    spark: SparkSession,
    root: str,
    start: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Flights dated from ``start`` to ``end`` inclusive, listing and reading only those date folders."""
    first, last = (f"{DATE_PARTITION}={day.isoformat()}" for day in (start, end))
    folders = [name for name in folder_names(spark, root) if first <= name <= last]
    flights = read_daily_files(spark, root, folders or None)
    return flights.where(F.col("flight_date").between(F.lit(start), F.lit(end)))


def register_flights(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Declare table ``name`` over a daily-folder location and discover its date partitions.

    Returns the registered table (flight-line columns plus ``date``).
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DAILY_FILE_SCHEMA.fields)
    options = ", ".join(f"{key} '{value}'" for key, value in CSV_READ.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({options}) "
        f"PARTITIONED BY ({DATE_PARTITION}) LOCATION '{root}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def partition_counts(table: DataFrame) -> DataFrame:
    """Rows per date partition of a registered daily-folder table: ``flight_date, flights``."""
    return table.groupBy(F.col(DATE_PARTITION).alias("flight_date")).agg(F.count(F.lit(1)).alias("flights"))
