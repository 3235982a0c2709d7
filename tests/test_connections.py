"""Connection and alternative-itinerary jobs against SQL that lists every trip and pair, and on hand-made days."""

from __future__ import annotations

import datetime

import pytest

from tarmac.operators import connections
from tests.helpers import assert_same_rows


DAY = datetime.date(2008, 3, 1)
NEXT = datetime.date(2008, 3, 2)
FLIGHT = (
    "flight_date date, carrier string, flight_num string, origin string, dest string, dep_time string,"
    " arr_time string, dep_delay double, arr_delay double, cancelled int"
)


def flights_of(spark, *rows):
    """Flights (date, origin, dest, dep_time, arr_time, dep_delay, arr_delay, cancelled) of one carrier."""
    full = [(r[0], "AA", str(i), *r[1:]) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, FLIGHT)


def test_reach_needs_half_an_hour_and_ends_with_the_day(spark):
    flights = flights_of(
        spark,
        (DAY, "AAA", "BBB", "900", "1000", 0.0, 0.0, 0),
        (DAY, "AAA", "BBB", "900", "1000", 0.0, 0.0, 0),  # a repeated row
        (DAY, "BBB", "CCC", "1030", "1100", 0.0, 0.0, 0),  # just in time
        (DAY, "BBB", "DDD", "1029", "1100", 0.0, 0.0, 0),  # a minute too early
        (DAY, "CCC", "AAA", "1200", "1300", 0.0, 0.0, 0),  # back to where the trip began
        (DAY, "CCC", "EEE", "2330", "0030", 0.0, 0.0, 0),  # lands the next day
        (NEXT, "CCC", "FFF", "1200", "1300", 0.0, 0.0, 0),  # leaves the next day
        (DAY, "CCC", "GGG", "1200", "1300", 0.0, 0.0, 1),  # cancelled
        (DAY, "CCC", "HHH", None, "1300", 0.0, 0.0, 0),
        (DAY, "CCC", "III", "1260", "1300", 0.0, 0.0, 0),  # no time of day
        (DAY, "CCC", "JJJ", "1200", "2400", 0.0, 0.0, 0),
    )
    assert_same_rows(
        connections.same_day_reach(flights).collect(),
        [("AAA", DAY, 1, 2), ("BBB", DAY, 2, 3), ("CCC", DAY, 1, 1), ("CCC", NEXT, 1, 1)],
    )


def test_reach_goes_on_from_a_flight_that_takes_no_time(spark):
    flights = flights_of(
        spark,
        (DAY, "AAA", "BBB", "1000", "1000", 0.0, 0.0, 0),
        (DAY, "BBB", "CCC", "1030", "1030", 0.0, 0.0, 0),
        (DAY, "CCC", "CCC", "1100", "1100", 0.0, 0.0, 0),  # a round trip leads to no other airport
    )
    found = connections.same_day_reach(flights, change=30).collect()
    assert_same_rows(found, [("AAA", DAY, 1, 2), ("BBB", DAY, 1, 1), ("CCC", DAY, 0, 0)])


def test_missed_connections_across_midnight_and_at_the_limits(spark):
    flights = flights_of(
        spark,
        (DAY, "AAA", "HUB", "2200", "2330", 0.0, 20.0, 0),
        (NEXT, "HUB", "BBB", "0000", "0100", 0.0, 0.0, 0),  # 30 minutes after: made
        (NEXT, "HUB", "CCC", "130", "0300", -110.0, 0.0, 0),  # 120 minutes after, but left before: missed
        (NEXT, "HUB", "DDD", "131", "0300", 0.0, 0.0, 0),  # 121 minutes after
        (DAY, "HUB", "EEE", "2359", "0100", 0.0, 0.0, 0),  # 29 minutes after
        (NEXT, "HUB", "FFF", "0010", "0100", None, 0.0, 0),  # unknown delay
        (NEXT, "HUB", "GGG", "0020", "0100", -30.0, None, 0),  # leaves as the first arrives: made
    )
    assert_same_rows(connections.missed_connections(flights).collect(), [("HUB", "AA", 3, 1, 1 / 3)])


def test_repeated_rows_multiply_connections(spark):
    into, out = (DAY, "AAA", "HUB", "0900", "1000", 0.0, 90.0, 0), (DAY, "HUB", "BBB", "1100", "1200", 0.0, 0.0, 0)
    flights = flights_of(spark, *[into] * 3, *[out] * 4)
    assert_same_rows(connections.missed_connections(flights).collect(), [("HUB", "AA", 12, 12, 1.0)])
