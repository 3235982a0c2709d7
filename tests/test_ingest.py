"""Archive ingest, line decoding and daily-folder tables."""

from __future__ import annotations

import csv
import datetime
import io
import os
import re
import uuid
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac.plans import ingest
from tarmac.schema import FLIGHT_SCHEMA
from tarmac.sources import archives as arc
from tarmac.sources import tables
from tests.helpers import assert_same_rows, duck_rows

KEPT = [0, 2, 3, 4, 6, 10, 11, 17, 23, 25, 34, 36, 41]


def brute_force_ingest(tables_dir: str):
    """Unzip and split every archive in plain Python: (accepted rows, rejects, manifest)."""
    table = pq.read_table(os.path.join(tables_dir, "archives.parquet")).to_pylist()
    accepted, rejected, manifest = [], [], []
    for row in table:
        path, content = row["path"], row["content"]
        member = os.path.basename(path)[:-4] + ".csv"
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            text = zf.read(member).decode("utf-8", errors="replace")
        except Exception:
            rejected.append((path, None, "corrupt_archive"))
            text = None
        m = re.search(r"_([0-9]+)_([1-9][0-9]*)\.zip$", path)
        records = acc = rej = 0
        if text is not None:
            lines = text.splitlines()
            for no, line in enumerate(lines):
                if no == 0:
                    continue
                fields = next(csv.reader([line])) if line else [""]
                records += 1
                ok_date = len(fields) >= 42 and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[5])
                date = None
                if ok_date:
                    try:
                        date = datetime.date.fromisoformat(fields[5])
                    except ValueError:
                        date = None
                if len(fields) < 42:
                    rejected.append((path, no, "short_record"))
                    rej += 1
                elif date is None:
                    rejected.append((path, no, "bad_date"))
                    rej += 1
                else:
                    accepted.append(tuple(fields[i] for i in KEPT) + (date,))
                    acc += 1
        if m:
            manifest.append(
                (path, int(m.group(1)), int(m.group(2)), text is not None, records, acc, rej, row["length"])
            )
    return accepted, rejected, manifest


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_ingest_outputs_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    accepted, rejected, manifest = brute_force_ingest(folder)
    assert accepted and rejected
    assert_same_rows(ingest.ingest_archives_job(spark, folder).collect(), accepted)
    assert_same_rows(ingest.ingest_rejects_job(spark, folder).collect(), rejected)
    assert_same_rows(ingest.archive_manifest_job(spark, folder).collect(), manifest)


def test_each_archive_goes_to_python_alone(spark, tables_dir):
    records = arc.read_archives(spark.read.parquet(os.path.join(tables_dir, "archives.parquet")))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" in plan


def test_ingest_rerun_leaves_same_folders(spark, tables_dir, scratch):
    out = os.path.join(scratch, f"ingest-{uuid.uuid4().hex}")
    source = spark.read.parquet(os.path.join(tables_dir, "archives.parquet"))
    arc.ingest_archives(source, f"{out}/flights", f"{out}/rejects")
    first = arc.read_raw_daily_files(spark, f"{out}/flights").collect()
    folders = sorted(os.listdir(f"{out}/flights"))
    arc.ingest_archives(source, f"{out}/flights", f"{out}/rejects")
    assert sorted(os.listdir(f"{out}/flights")) == folders
    assert all(f.startswith("date=") or f.startswith("_") for f in folders)
    assert_same_rows(arc.read_raw_daily_files(spark, f"{out}/flights").collect(), first)


LINE_CASES = [
    (ingest.decode_flight_lines_job, ingest.DECODE_FLIGHT_LINES_SQL),
    (ingest.flight_line_rejects_job, ingest.FLIGHT_LINE_REJECTS_SQL),
    (ingest.encode_flight_lines_job, ingest.ENCODE_FLIGHT_LINES_SQL),
    (ingest.write_daily_files_job, ingest.WRITE_DAILY_FILES_SQL),
    (ingest.register_flights_job, ingest.REGISTER_FLIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", LINE_CASES, ids=[c[0].__name__ for c in LINE_CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_line_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck_rows(folder, sql))


def test_every_line_decoded_rejected_or_dropped(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "flight_lines.parquet"))
    decoded = ingest.decode_flight_lines_job(spark, odd_dir).count()
    rejected = ingest.flight_line_rejects_job(spark, odd_dir).count()
    dropped = lines.where("value = 'END' OR value = ''").count()
    assert decoded + rejected + dropped == lines.count()


def test_range_scan_reads_only_partitions_in_range(spark, tables_dir, scratch):
    root = os.path.join(scratch, f"daily-{uuid.uuid4().hex}")
    tables.write_daily_files(spark.read.parquet(os.path.join(tables_dir, "flights.parquet")), root)
    got = ingest.flights_in_range_of(spark, root)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*date", plan)
    assert_same_rows(got.collect(), duck_rows(tables_dir, ingest.FLIGHTS_IN_RANGE_SQL))


def test_range_scan_lists_only_folders_in_range(spark, scratch):
    root = os.path.join(scratch, f"range-{uuid.uuid4().hex}")
    days = [datetime.date(2007, 12, 30) + datetime.timedelta(days=n) for n in range(5)]
    rows = [(d.year, d.month, d.day, d.isoweekday(), "CA", "1", "AAA", "BBB", "0900", 1.0, "1000", 2.0, 0, d) for d in days]
    tables.write_daily_files(spark.createDataFrame(rows, FLIGHT_SCHEMA), root)
    got = tables.flights_in_range(spark, root, days[1], days[2])
    assert {re.search(r"date=([0-9-]+)/", f)[1] for f in got.inputFiles()} == {"2007-12-31", "2008-01-01"}
    assert_same_rows(got.collect(), rows[1:3])
    assert tables.flights_in_range(spark, root, datetime.date(1999, 1, 1), datetime.date(1999, 2, 1)).collect() == []


# A made-up archive record: every field named by its position, but for those given.
def _record(**fields: str) -> str:
    values = {f"f{i}": f"f{i}" for i in range(44)} | {"f5": "2008-01-03"} | fields
    return ",".join(values.values())


def test_a_folder_of_archives_keeps_quoted_fields_whole(spark, scratch):
    root = os.path.join(scratch, f"folder-{uuid.uuid4().hex}")
    os.makedirs(f"{root}/2008")
    long = "x" * 100_000
    records = [
        "a header",
        _record(f6='"A,B"'),
        _record(f6='"line\nbreak"'),
        "too,short",
        _record(f6='"say ""hi"""', f10="  7 "),
        _record(f6=f'"{long}"', f10=""),
        _record(f5="2008-13-01"),
    ]
    with zipfile.ZipFile(f"{root}/2008/On_Time_2008_1.zip", "w") as z:
        z.writestr("On_Time_2008_1.csv", "\n".join(records))
    with open(f"{root}/2008/On_Time_2008_2.zip", "wb") as fh:
        fh.write(b"not a zip, on purpose")

    arc.ingest_archives(arc.scan_archives(spark, root), f"{root}-out/flights", f"{root}-out/rejects")
    got = arc.read_raw_daily_files(spark, f"{root}-out/flights").select("carrier", "flight_num", "cancelled", "flight_date")
    day = datetime.date(2008, 1, 3)
    assert_same_rows(
        got.collect(),
        [
            ("A,B", "f10", "f41", day),
            ("line\nbreak", "f10", "f41", day),
            ('say "hi"', "  7 ", "f41", day),
            (long, "", "f41", day),
        ],
    )
    rejected = spark.read.parquet(f"{root}-out/rejects").collect()
    found = [(os.path.basename(r.path), r.record_no, r.reason) for r in rejected]
    assert_same_rows(
        found,
        [
            ("On_Time_2008_1.zip", 3, "short_record"),
            ("On_Time_2008_1.zip", 6, "bad_date"),
            ("On_Time_2008_2.zip", None, "corrupt_archive"),
        ],
    )


def test_a_date_is_one_file_however_many_tasks_hold_it(spark, scratch):
    root = os.path.join(scratch, f"spread-{uuid.uuid4().hex}")
    day = datetime.date(2008, 1, 3)
    delays = [0.0, -0.0, 7.0, -7.0, 0.25, 1.005, -1e-3, 2147483648.0, 1e15, None]
    rows = [(2008, 1, 3 + n % 3, 4, "CA", str(n), "AAA", "BBB", "0900", d, "1000", d, 0, day + datetime.timedelta(days=n % 3)) for n in range(30) for d in delays]
    tables.write_daily_files(spark.createDataFrame(rows, FLIGHT_SCHEMA).repartition(12), root)
    files = [len([f for f in os.listdir(f"{root}/{d}") if f.startswith("part-")]) for d in os.listdir(root) if d.startswith("date=")]
    assert files == [1, 1, 1]
    assert_same_rows(tables.read_daily_files(spark, root).collect(), rows)
    text = "".join(r.value for r in spark.read.text(root).select("value").collect())
    assert all(f",{shown}," in text for shown in ("0.00", "-0.00", "7.00", "-7.00", "0.25", "1.005", "2147483648.00"))


def test_a_date_stays_one_file_when_tasks_would_be_too_large(spark, scratch):
    root = os.path.join(scratch, f"large-{uuid.uuid4().hex}")
    day = F.date_add(F.lit(datetime.date(2008, 1, 1)), (F.col("id") % 100).cast("int"))
    values = {"flight_date": day, "flight_num": F.sha2(F.col("id").cast("string"), 256), "dep_delay": F.lit(1.0)}
    rows = spark.range(0, 20_000, 1, 12).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        tables.write_daily_files(rows, root)
    finally:
        spark.conf.set(size, before)
    files = [len([f for f in os.listdir(f"{root}/{d}") if f.startswith("part-")]) for d in os.listdir(root) if d.startswith("date=")]
    assert files == [1] * 100
    assert tables.read_daily_files(spark, root).count() == 20_000


def test_daily_files_keep_every_value(spark, scratch):
    root = os.path.join(scratch, f"exact-{uuid.uuid4().hex}")
    day, other = datetime.date(2008, 1, 3), datetime.date(2008, 1, 4)
    texts = ["A,B", '"', 'a "b" c', "back\\slash", "\\", "  outer  ", "", None, "line\nbreak", "\r", "#", "null", "é"]
    rows = [(2008, 1, 3, 4, t, "1", "AAA", t, "0900", 5.125, t, -2.0, 0, day) for t in texts]
    rows += [(None,) * 13 + (day,), (2008, 1, 4, 5, "CA", "1", "AAA", "BBB", None, 1e-9, None, 1e12, None, other)]
    tables.write_daily_files(spark.createDataFrame(rows, FLIGHT_SCHEMA), root)
    assert_same_rows(tables.read_daily_files(spark, root).collect(), rows)
    assert_same_rows(tables.register_flights(spark, "exact_flights", root).select("carrier").collect(), [(r[4],) for r in rows])

    again = [(2008, 1, 4, 5, "CB", *[None] * 8, other)]
    tables.write_daily_files(spark.createDataFrame(again, FLIGHT_SCHEMA), root)
    assert_same_rows(tables.read_daily_files(spark, root).collect(), rows[:-1] + again)
