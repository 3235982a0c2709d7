"""Forecast job: learn arrival delays from earlier years and tell them for a later one."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import operated
from tarmac.operators.forecast import forecast_arrivals, forecast_errors, learn_forecast
from tarmac.plans.common import flights
from tarmac.sinks import store_table
from tarmac.workspace import new_run_dir

FORECAST_COLUMNS = ["flight_date", "carrier", "flight_num", "origin", "dest", "dep_time", "dep_delay", "arr_delay"]


def arrival_delay_forecast_job(spark: SparkSession, tables_dir: str, year: int = 2008) -> DataFrame:
    """Forecast the arrival delay of every operated flight of ``year`` that left, from all years before it.

    Stores the forecasts, and beside them, in ``arrival_delay_forecast_errors``, how
    far the model and a plain forecast are off where the arrival delay is known.
    """
    f = flights(spark, tables_dir)
    model = new_run_dir(spark, "arrival-delay-model")
    learn_forecast(f.where(F.col("flight_date") < F.lit(datetime.date(year, 1, 1))), model)
    within = F.col("flight_date").between(F.lit(datetime.date(year, 1, 1)), F.lit(datetime.date(year, 12, 31)))
    left = f.where(operated() & within & F.col("dep_delay").isNotNull()).select(*FORECAST_COLUMNS)
    found = store_table(spark, forecast_arrivals(left, model), "arrival_delay_forecast")
    store_table(spark, forecast_errors(found, model), "arrival_delay_forecast_errors")
    return found
