"""Schemas shared by batch and streaming code.

A flight leg has thirteen fields in a fixed order (the order of a flight
line) plus its flight date, which a date-partitioned table keeps only in the
folder name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The thirteen fields of a flight line, in line order.
LINE_FIELDS = [
    "year",
    "month",
    "day",
    "weekday",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "dep_time",
    "dep_delay",
    "arr_time",
    "arr_delay",
    "cancelled",
]

FLIGHT_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("weekday", IntegerType()),
        StructField("carrier", StringType()),
        StructField("flight_num", StringType()),
        StructField("origin", StringType()),
        StructField("dest", StringType()),
        StructField("dep_time", StringType()),
        StructField("dep_delay", DoubleType()),
        StructField("arr_time", StringType()),
        StructField("arr_delay", DoubleType()),
        StructField("cancelled", IntegerType()),
        StructField("flight_date", DateType()),
    ]
)

FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]

# Daily files hold flight lines; cancelled is written as 0.00 / 1.00, so the
# file schema reads it as a number and the reader narrows it to an integer.
# The partition folder date=YYYY-MM-DD supplies the flight date.
DAILY_FILE_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("weekday", IntegerType()),
        StructField("carrier", StringType()),
        StructField("flight_num", StringType()),
        StructField("origin", StringType()),
        StructField("dest", StringType()),
        StructField("dep_time", StringType()),
        StructField("dep_delay", DoubleType()),
        StructField("arr_time", StringType()),
        StructField("arr_delay", DoubleType()),
        StructField("cancelled", DoubleType()),
        StructField("date", DateType()),
    ]
)

# One text line of a daily file, addressed by file and line number.
LINE_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)
