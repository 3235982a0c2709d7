"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed flight table of the folder."""
    return read_table(spark, tables_dir, "flights")
