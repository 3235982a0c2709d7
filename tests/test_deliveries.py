"""Import of archive deliveries, on made-up archives and compared with plain Python on the tables."""

from __future__ import annotations

import collections
import csv
import datetime
import io
import os
import uuid
import zipfile

import pytest

from tarmac.plans import ingest
from tarmac.sources.archives import read_raw_daily_files
from tarmac.streaming import delay_tables, deliveries
from tests.helpers import assert_same_rows

FIRST, LAST = datetime.date(1988, 1, 1), datetime.date(2008, 12, 31)
DAY, NEXT = datetime.date(2008, 1, 1), datetime.date(2008, 1, 2)


def record(date: datetime.date | str, carrier: str = "AA", dest: str = "BBB", dep: str = "1.00", arr: str = "2.00", cancelled: str = "0.00"):
    """A made-up archive record with the fields that are kept."""
    fields = [""] * 45
    named = {0: "2008", 2: "1", 3: "1", 4: "2", 5: str(date), 6: carrier, 10: "7", 11: "AAA", 17: dest, 23: "0900", 25: dep, 34: "1000", 36: arr, 41: cancelled}
    for place, text in named.items():
        fields[place] = text
    return fields


class Tree:
    """A folder of archives, with the time at which each was stored."""

    def __init__(self, scratch: str):
        self.path = os.path.join(scratch, "trees", uuid.uuid4().hex)
        os.makedirs(self.path)

    def store(self, path: str, records: list | bytes, stored: int) -> None:
        target = f"{self.path}/{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if isinstance(records, bytes):
            with open(target, "wb") as file:
                file.write(records)
        else:
            text = io.StringIO()
            csv.writer(text).writerows([["header"] * 45, *records])
            with zipfile.ZipFile(target, "w") as archive:
                archive.writestr(os.path.basename(path)[:-4] + ".csv", text.getvalue())
        os.utime(target, (stored, stored))


def january(delivery: str) -> str:
    return f"{delivery}/2008/On_Time_On_Time_Performance_2008_1.zip"


def held(spark, home):
    """Days with an archive, as the import reports them."""
    rows = deliveries.imported_days(spark, home, FIRST, LAST).where("archives > 0").collect()
    return {r.flight_date: (r.archives, r.source, r.flights, r.carriers) for r in rows}


def test_the_archive_stored_last_keeps_the_day_in_whatever_order_they_come(spark, scratch):
    tree = Tree(scratch)
    home = f"{tree.path}-home"
    tree.store(january("new"), [record(DAY, "AA"), record(DAY, "BB, Inc"), record(DAY, "AA")], 2_000_000_000)
    deliveries.import_archive_tree(spark, tree.path, home)
    assert held(spark, home) == {DAY: (1, "/" + january("new"), 3, 2)}
    # An older archive comes late: it brings the second day, but must not take back the first one.
    tree.store(january("old"), [record(DAY, "CC"), record(NEXT, "CC"), record("2008-02-30"), ["short"]], 1_000_000_000)
    deliveries.import_archive_tree(spark, tree.path, home)
    expected = {DAY: (2, "/" + january("new"), 3, 2), NEXT: (1, "/" + january("old"), 1, 1)}
    assert held(spark, home) == expected
    kept = read_raw_daily_files(spark, f"{home}/daily").select("flight_date", "carrier").collect()
    assert_same_rows(kept, [(DAY, "AA"), (DAY, "BB, Inc"), (DAY, "AA"), (NEXT, "CC")])
    # Importing again changes nothing.
    batches = sorted(os.listdir(f"{home}/days"))
    deliveries.import_archive_tree(spark, tree.path, home)
    assert held(spark, home) == expected
    assert sorted(os.listdir(f"{home}/days")) == batches
    rejects = [("/" + january("old"), 3, "bad_date"), ("/" + january("old"), 4, "short_record")]
    assert_same_rows(deliveries.import_rejects(spark, home).collect(), rejects)


def test_ties_other_names_and_broken_archives(spark, scratch):
    tree = Tree(scratch)
    home = f"{tree.path}-home"
    tree.store(january("a"), [record(DAY)], 1_500_000_000)
    tree.store(january("b"), [record(DAY), record(DAY)], 1_500_000_000)  # stored in the same second: the greater path
    tree.store(january("c"), b"no zip", 1_600_000_000)
    tree.store("d/2007/On_Time_On_Time_Performance_2008_1.zip", [record(NEXT)], 1_600_000_000)
    tree.store("d/2008/On_Time_On_Time_Performance_2008_01.zip", [record(NEXT)], 1_600_000_000)
    tree.store("d/2009/On_Time_On_Time_Performance_2009_1.zip", [record(NEXT)], 1_600_000_000)
    deliveries.import_archive_tree(spark, tree.path, home)
    assert held(spark, home) == {DAY: (2, "/" + january("b"), 2, 1)}
    assert_same_rows(deliveries.import_rejects(spark, home).collect(), [("/" + january("c"), None, "corrupt_archive")])


def test_a_folder_without_archives_has_an_empty_calendar(spark, scratch):
    days = ingest.import_archive_folder_job(spark, Tree(scratch).path).collect()
    assert len(days) == (LAST - FIRST).days + 1
    assert {tuple(r)[1:] for r in days} == {(0, None, 0, 0)}


def test_an_import_that_breaks_off_is_made_up_for(spark, scratch):
    tree = Tree(scratch)
    home = f"{tree.path}-home"
    tree.store(january("a"), [record(DAY)], 1_500_000_000)

    def fail(records, number):
        raise RuntimeError("made-up failure")

    with pytest.raises(Exception, match="made-up failure"):
        deliveries.import_archive_tree(spark, tree.path, home, days_changed=fail)
    seen = []
    deliveries.import_archive_tree(spark, tree.path, home, days_changed=lambda records, number: seen.append(records.count()))
    assert seen == [1]
    assert held(spark, home) == {DAY: (1, "/" + january("a"), 1, 1)}


def test_a_restated_day_replaces_its_share_of_every_mean(spark, scratch):
    tree = Tree(scratch)
    home = f"{tree.path}-home"
    first = [
        record(DAY, "AA", "BBB", "10.00", "20.00"),
        record(DAY, "AA", "CCC", "10.00", ""),
        record(NEXT, "AA", "BBB", "-3.00", "5.00"),
        record(NEXT, "BB", "BBB", "9.00", "9.00", cancelled="1.00"),
        record(NEXT, "BB", "BBB", "late", "9.00"),  # no number, so no flight
    ]
    tree.store(january("a"), first, 1_500_000_000)
    delay_tables.import_delays(spark, tree.path, home)
    expected = [
        ("airport_carrier", "AAA", "AA", 3, 5),
        ("airport_destination", "AAA", "BBB", 2, 3),
        ("airport_destination", "AAA", "CCC", 1, 10),
        ("route_arrival", "AAA", "BBB", 2, 12),
        ("route_arrival", "AAA", "CCC", 1, None),
    ]
    order = ["result", "airport", "partner", "flights", "mean_delay"]
    assert_same_rows(delay_tables.read_delays(spark, home).select(order).collect(), expected)
    # The first day comes again with nothing but a cancelled flight: all that it had given must go.
    tree.store(january("b"), [record(DAY, "AA", "CCC", "50.00", "50.00", cancelled="1.00")], 1_600_000_000)
    delay_tables.import_delays(spark, tree.path, home)
    expected = [("airport_carrier", "AAA", "AA", 1, -3), ("airport_destination", "AAA", "BBB", 1, -3), ("route_arrival", "AAA", "BBB", 1, 5)]
    assert_same_rows(delay_tables.read_delays(spark, home).select(order).collect(), expected)


def test_delay_tables_are_the_same_for_any_batches(spark, scratch):
    tree = Tree(scratch)
    for i in range(5):
        days = [record(DAY + datetime.timedelta(days=d), f"A{d % 2}", f"B{i}", f"{i * d}.00", f"{i + d}.00") for d in range(i, i + 3)]
        tree.store(january(f"d{i}"), days, 1_500_000_000 + i * 7 % 5)
    one, several = (ingest.incremental_delay_tables_job(spark, tree.path, per_batch=n).collect() for n in (None, 2))
    assert one
    assert_same_rows(one, several)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_import_matches_plain_python_on_the_archives_table(spark, request, scratch, which):
    from tests.test_ingest import brute_force_ingest

    folder = request.getfixturevalue(which)
    tree = Tree(scratch)
    counts = collections.defaultdict(lambda: collections.defaultdict(list))
    for row in spark.read.parquet(f"{folder}/archives.parquet").collect():
        target = f"{tree.path}{row.path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as file:
            file.write(row.content)
        stored = row.modification_time.replace(tzinfo=datetime.timezone.utc).timestamp()
        os.utime(target, (stored, stored))
        single = os.path.join(scratch, "single", uuid.uuid4().hex)
        spark.createDataFrame([row]).write.parquet(f"{single}/archives.parquet")
        for kept in brute_force_ingest(single)[0]:
            counts[kept[-1]][stored, row.path].append(kept[4])
    expected = {
        date: (len(of), max(of)[1], len(of[max(of)]), len(set(of[max(of)]))) for date, of in counts.items() if FIRST <= date <= LAST
    }
    home = f"{tree.path}-home"
    deliveries.import_archive_tree(spark, tree.path, home)
    assert held(spark, home) == expected
