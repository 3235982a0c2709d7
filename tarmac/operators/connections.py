"""What can be reached, and what is missed, when flights connect.

Both questions are about chains of flights at one airport, and neither lists the
pairs of flights that connect: a busy hub has more of them than flights.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import minute_of_day, operated

#: Minutes that a traveller needs at least to change flights, and waits at most.
LEAST_CHANGE = 30
MOST_CHANGE = 120


def _timed(f: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of operated flights, with scheduled ``departs`` and ``arrives`` in minutes of the day."""
    timed = F.struct(*columns, minute_of_day("dep_time").alias("departs"), minute_of_day("arr_time").alias("arrives"))
    # A generator keeps the filter above it, so that times are read once and not again to filter.
    return f.where(operated()).select(F.inline(F.array(timed))).where("departs IS NOT NULL AND arrives IS NOT NULL")


def same_day_reach(f: DataFrame, change: int = LEAST_CHANGE) -> DataFrame:
    """Other airports that can be reached on a day: ``airport, flight_date, direct, reachable``.

    A trip is a chain of operated flights of one date; each leaves where the one
    before landed, at least ``change`` minutes after its scheduled arrival. Flights
    that arrive the next day are left out.

    Of the flights of a route that leave in the same minute only the first to
    arrive matters, so a day comes down to its timetable, however many rows it
    has. A timetable is gone through once, from the last departure to the first.
    """
    legs = (
        _timed(f, "flight_date", "origin", "dest")
        .where("arrives >= departs")
        .groupBy("flight_date", "origin", "dest", "departs")
        .agg(F.min("arrives").alias("arrives"))
    )
    in_order = legs.repartition("flight_date").sortWithinPartitions("flight_date", F.desc("departs"))
    return in_order.mapInArrow(lambda batches: _sweep(batches, change), "airport string, flight_date date, direct bigint, reachable bigint")


_REACH = pa.schema([("airport", pa.string()), ("flight_date", pa.date32()), ("direct", pa.int64()), ("reachable", pa.int64())])


class _Day:
    """Sets of airports, as bits of a number, that flights of one day lead to."""

    def __init__(self):
        self.bits: dict[str, int] = {}
        self.direct: dict[str, int] = {}
        # For each airport: departures so far, latest first and negated, and what can be reached from each on.
        self.departures: dict[str, tuple[list[int], list[int]]] = {}

    def bit(self, airport: str) -> int:
        return self.bits.setdefault(airport, 1 << len(self.bits))

    def add(self, origin: str, dest: str, departs: int, ready: int) -> None:
        """Add a flight that leaves no later than all before, and from which one can go on at ``ready``."""
        reached = self.bit(dest)
        self.direct[origin] = self.direct.get(origin, 0) | reached
        if dest in self.departures:
            times, sets = self.departures[dest]
            if on := bisect_right(times, -ready):
                reached |= sets[on - 1]
        times, sets = self.departures.setdefault(origin, ([], []))
        times.append(-departs)
        sets.append(reached | (sets[-1] if sets else 0))

    def rows(self, date) -> list[dict]:
        others = lambda found, airport: (found & ~self.bit(airport)).bit_count()
        return [
            {"airport": a, "flight_date": date, "direct": others(self.direct[a], a), "reachable": others(sets[-1], a)}
            for a, (_, sets) in self.departures.items()
        ]


def _sweep(batches: Iterator[pa.RecordBatch], change: int) -> Iterator[pa.RecordBatch]:
    """Reach of every airport for flights in order of date and falling departure."""
    day, date = _Day(), None
    for batch in batches:
        done = []
        columns = (batch[name].to_pylist() for name in ("flight_date", "origin", "dest", "departs", "arrives"))
        for flight_date, origin, dest, departs, arrives in zip(*columns, strict=True):
            if flight_date != date:
                done += day.rows(date)
                day, date = _Day(), flight_date
            day.add(origin, dest, departs, arrives + change)
        yield pa.RecordBatch.from_pylist(done, _REACH)
    yield pa.RecordBatch.from_pylist(day.rows(date), _REACH)


def missed_connections(f: DataFrame, least: int = LEAST_CHANGE, most: int = MOST_CHANGE) -> DataFrame:
    """Connections between a carrier's own flights: ``airport, carrier, connections, missed, missed_share``.

    A flight connects to those of the same carrier that are scheduled to leave the
    airport ``least`` to ``most`` minutes after it arrives, across midnight too. A
    connection is missed if the first flight arrived later than the second left.
    Repeated rows count each time.

    Time is cut into slots as long as that span, so the departures that an arrival
    connects to are the end of one slot and the beginning of the next. Within a
    slot all arrivals and departures are gone through in the order in which they
    really happened, counting departures by minute: a connection is missed if the
    departure came first. Slots are spread over tasks, so a hub is divided.
    """
    span = most - least + 1
    flights = _timed(f, "carrier", "origin", "dest", "dep_delay", "arr_delay", (F.unix_date("flight_date").cast("bigint") * 1440).alias("midnight"))
    leaves = F.col("midnight") + F.col("departs")
    lands = F.col("midnight") + F.col("arrives") + F.when(F.col("arrives") < F.col("departs"), 1440).otherwise(0)
    first = lands + least

    def row(airport: str, leaving: bool, happened: Column, slot: Column, begin: Column | int, end: Column | int) -> Column:
        values = {"airport": F.col(airport), "leaving": F.lit(leaving), "happened": happened, "slot": slot, "begin": F.lit(begin).cast("int"), "end": F.lit(end).cast("int")}
        return F.struct(*(value.alias(name) for name, value in values.items()))

    # An arrival looks at the minutes from ``begin`` up to ``end`` of a slot, a departure stands at ``begin``.
    arrival, departure = lands + F.col("arr_delay"), leaves + F.col("dep_delay")
    rows = F.array(
        row("dest", False, arrival, F.floor(first / span), first % span, span),
        row("dest", False, arrival, F.floor(first / span) + 1, 0, first % span),
        row("origin", True, departure, F.floor(leaves / span), leaves % span, span),
    )
    placed = flights.select("carrier", F.inline(rows)).where("happened IS NOT NULL AND begin < end")
    keys = ["airport", "carrier", "slot"]
    in_order = placed.repartition(*keys).sortWithinPartitions(*keys, "happened", "leaving")
    counted = in_order.mapInArrow(lambda batches: _count_slots(batches, span), "airport string, carrier string, connections bigint, missed bigint")
    total = counted.groupBy("airport", "carrier").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    return total.where("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections"))


_COUNTED = pa.schema([("airport", pa.string()), ("carrier", pa.string()), ("connections", pa.int64()), ("missed", pa.int64())])


def _count_slots(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Connections and missed ones of each slot with any, for rows in order of slot and of what happened."""
    key, left, looks, missed = None, [0] * span, {}, 0

    def slot_row() -> list[dict]:
        connections = sum(times * sum(left[begin:end]) for (begin, end), times in looks.items())
        return [{"airport": key[0], "carrier": key[1], "connections": connections, "missed": missed}] if connections else []

    for batch in batches:
        done = []
        columns = (batch[name].to_pylist() for name in ("airport", "carrier", "slot", "leaving", "begin", "end"))
        for airport, carrier, slot, leaving, begin, end in zip(*columns, strict=True):
            if key != (airport, carrier, slot):
                done += slot_row()
                key, left, looks, missed = (airport, carrier, slot), [0] * span, {}, 0
            if leaving:
                left[begin] += 1
            else:
                looks[begin, end] = looks.get((begin, end), 0) + 1
                missed += sum(left[begin:end])
        if done:
            yield pa.RecordBatch.from_pylist(done, _COUNTED)
    yield pa.RecordBatch.from_pylist(slot_row(), _COUNTED)
