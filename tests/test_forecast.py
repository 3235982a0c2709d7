"""The arrival delay forecast: its bound on the tables, and what it learns from small made-up rows."""

from __future__ import annotations

import datetime
import math
import os

import pytest

from tarmac.operators import forecast
from tarmac.plans.forecast import FORECAST_COLUMNS, arrival_delay_forecast_job
from tests.helpers import assert_same_rows, duck_rows

FLIGHT = "carrier string, origin string, dest string, dep_delay double, arr_delay double, cancelled int"


@pytest.mark.parametrize("which", ["small_dir", "tables_dir", "odd_dir"])
def test_forecast_is_about_as_good_as_the_plain_one_or_better(spark, request, which):
    folder = request.getfixturevalue(which)
    found = arrival_delay_forecast_job(spark, folder)
    columns = ", ".join(FORECAST_COLUMNS)
    in_2008 = "cancelled = 0 AND dep_delay IS NOT NULL AND year(flight_date) = 2008"
    assert_same_rows(found.drop("predicted_delay").collect(), duck_rows(folder, f"SELECT {columns} FROM flights WHERE {in_2008}"))
    mean = "SELECT avg(arr_delay - dep_delay) FROM flights WHERE cancelled = 0 AND flight_date < DATE '2008-01-01'"
    [(plain,)] = duck_rows(folder, f"SELECT avg((arr_delay - dep_delay - ({mean})) ** 2) FROM flights WHERE {in_2008}")
    rows = found.collect()
    assert all(math.isfinite(r.predicted_delay) for r in rows)
    known = [r for r in rows if r.arr_delay is not None]
    error = sum((r.arr_delay - r.predicted_delay) ** 2 for r in known) / len(known)
    assert error <= 1.1 * plain
    report = spark.table("arrival_delay_forecast_errors").first()
    assert report.flights == len(known)
    assert (report.model_error, report.plain_error) == pytest.approx((error, plain))


def learned(spark, scratch, rows, name):
    path = os.path.join(scratch, "models", name)
    forecast.learn_forecast(spark.createDataFrame(rows, FLIGHT), path)
    return path


def test_differences_between_routes_and_carriers_are_learned(spark, scratch):
    # Made-up flights: carrier BB loses 8 minutes more than AA, and the route to YYY 20 more than that to XXX.
    rows = [
        (carrier, "HUB", dest, float(late), float(late + loss + more + i % 3 - 1), 0)
        for carrier, loss in (("AA", 0), ("BB", 8))
        for dest, more in (("XXX", 0), ("YYY", 20))
        for late in (0, 10, 50)
        for i in range(60)
    ]
    path = learned(spark, scratch, rows, "differences")
    asked = [("AA", "HUB", "XXX", 5.0, None, 0), ("BB", "HUB", "YYY", 5.0, None, 0), ("CC", "AWAY", "ZZZ", 5.0, None, 0), ("AA", "HUB", "XXX", None, None, 0)]
    told = [r.predicted_delay for r in forecast.forecast_arrivals(spark.createDataFrame(asked, FLIGHT), path).orderBy("carrier", "dep_delay").collect()]
    assert told[0] is None
    # A carrier and airports never seen get the mean loss of 14 minutes.
    assert told[1:] == pytest.approx([5.0, 33.0, 19.0], abs=0.5)


def test_chance_differences_are_not_learned(spark, scratch):
    # Made-up flights: every route has the same mixture of gains and losses, in two flights only.
    rows = [("AA", f"A{i}", f"B{i}", 0.0, gain, 0) for i in range(40) for gain in (-6.0, 6.0)]
    path = learned(spark, scratch, rows, "chance")
    told = forecast.forecast_arrivals(spark.createDataFrame([("AA", "A1", "B1", 3.0, None, 0)], FLIGHT), path)
    assert told.first().predicted_delay == pytest.approx(3.0)


def test_without_anything_to_learn_from_there_is_no_forecast(spark, scratch):
    path = learned(spark, scratch, [("AA", "HUB", "XXX", 1.0, None, 0), ("AA", "HUB", "XXX", 1.0, 2.0, 1)], "nothing")
    asked = spark.createDataFrame([("AA", "HUB", "XXX", 1.0, 2.0, 0)], FLIGHT)
    assert [r.predicted_delay for r in forecast.forecast_arrivals(asked, path).collect()] == [None]


def test_one_flight_is_enough_to_learn_from(spark, scratch):
    path = learned(spark, scratch, [("AA", "HUB", "XXX", 1.0, 4.0, 0)], "single")
    asked = spark.createDataFrame([("BB", "HUB", "YYY", 10.0, None, 0)], FLIGHT)
    assert [r.predicted_delay for r in forecast.forecast_arrivals(asked, path).collect()] == [13.0]
