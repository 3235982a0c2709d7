"""Airport importance against a plain power iteration, and timetable periods against SQL and a plain scan."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tarmac.operators import network
from tarmac.plans import network as plans
from tests.helpers import assert_same_rows, duck_rows


def plain_importance(routes: list[tuple[str, str, int]], fly: float = 0.85) -> dict[str, float]:
    """The long-run shares of a traveller who moves 400 times."""
    airports = sorted({a for origin, dest, _ in routes for a in (origin, dest)})
    place = {a: i for i, a in enumerate(airports)}
    moves = np.zeros((len(airports), len(airports)))
    for origin, dest, flights in routes:
        moves[place[origin], place[dest]] += flights
    leaving = moves.sum(axis=1, keepdims=True)
    moves = np.where(leaving > 0, fly * moves / np.maximum(leaving, 1) + (1 - fly) / len(airports), 1 / len(airports))
    shares = np.full(len(airports), 1 / len(airports))
    for _ in range(400):
        shares = shares @ moves
    return dict(zip(airports, shares, strict=True))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_importance_equals_a_plain_power_iteration(spark, request, which):
    folder = request.getfixturevalue(which)
    found = dict(plans.airport_importance_job(spark, folder).collect())
    sql = "SELECT origin, dest, count(*) FROM flights WHERE cancelled = 0 GROUP BY ALL"
    assert found == pytest.approx(plain_importance(duck_rows(folder, sql)), rel=1e-7)
    assert sum(found.values()) == pytest.approx(1)


def test_importance_with_dead_ends_and_round_trips(spark):
    # A made-up network: END has no departures, LOOP only flies to itself, and one flight is cancelled.
    rows = [("AAA", "BBB", 0)] * 3 + [("AAA", "END", 0), ("BBB", "AAA", 0), ("LOOP", "LOOP", 0), ("END", "AAA", 1)]
    found = dict(network.airport_importance(spark.createDataFrame(rows, "origin string, dest string, cancelled int"), fly=0.5).collect())
    expected = plain_importance([("AAA", "BBB", 3), ("AAA", "END", 1), ("BBB", "AAA", 1), ("LOOP", "LOOP", 1)], fly=0.5)
    assert found == pytest.approx(expected, rel=1e-7)


def test_importance_of_no_flights(spark):
    assert network.airport_importance(spark.createDataFrame([], "origin string, dest string, cancelled int")).collect() == []


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_periods_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(plans.timetable_periods_job(spark, folder).collect(), duck_rows(folder, plans.TIMETABLE_PERIODS_SQL))


def test_periods_end_with_a_month_without_flights_and_answer_lookups(spark):
    day = datetime.date
    dates = [day(2007, 11, 30), day(2007, 12, 1), day(2008, 1, 31), day(2008, 1, 31), day(2008, 3, 1)]
    rows = [("AA", "XXX", "YYY", d) for d in dates] + [("BB", "XXX", "YYY", day(2008, 1, 5))]
    periods = network.timetable_periods(spark.createDataFrame(rows, "carrier string, origin string, dest string, flight_date date"))
    expected = [
        ("AA", "XXX", "YYY", day(2007, 11, 30), day(2008, 1, 31), 4),
        ("AA", "XXX", "YYY", day(2008, 3, 1), day(2008, 3, 1), 1),
        ("BB", "XXX", "YYY", day(2008, 1, 5), day(2008, 1, 5), 1),
    ]
    assert_same_rows(periods.collect(), expected)
    asked = [("XXX", "YYY", day(2008, 1, 5)), ("XXX", "YYY", day(2008, 2, 10)), ("XXX", "YYY", day(2008, 1, 31)), ("YYY", "XXX", day(2008, 1, 5))]
    found = network.carriers_on(periods, spark.createDataFrame(asked * 2, "origin string, destination string, date date")).collect()
    scan = [(*q, p[0]) for q in asked for p in expected if q[:2] == p[1:3] and p[3] <= q[2] <= p[4]]
    assert_same_rows(found, scan)
