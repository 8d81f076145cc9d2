"""Snapshots are released when whole, whatever way their lines arrive. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import warehouse_jobs
from starloom.sources.store import LoadStore
from starloom.streaming import jobs as streaming
from starloom.streaming import release

JAN, FEB, MAR = dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1)
#: Lines announced for each file.
FILES = {"a": (JAN, 5), "b": (JAN, 3), "c": (FEB, 4), "d": (MAR, 2)}
LINES = "line_id long, source_file string, snapshot_date date, received_at timestamp_ntz, line_no int, line string"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2022, 1, 1, 12, minute)


def lines(file: str, numbers, minute: int) -> list[tuple]:
    date = FILES.get(file, (JAN, 0))[0]
    return [(hash((file, n)) % 10**9, file, date, at(minute), n, f"{file}{n}") for n in numbers]


#: c lacks line 2 but has a surplus line 5 and a line 0; nobody announced x; a3 comes again later.
DELIVERED = [
    lines("a", [1, 2, 3], 1), lines("b", [3, 1], 2), lines("a", [5, 3, 4], 3), lines("x", [1], 4),
    lines("c", [1, 3, 4, 5, 0], 5), lines("b", [2], 6), lines("a", [3], 9),
]
EXPECTED = {(JAN, 2, 2, 0, 0, at(6)), (FEB, 1, 0, 1, 2, None), (MAR, 1, 0, 2, 0, None)}


@pytest.fixture
def deliver(spark, tmp_path):
    manifest = [(f, d, n) for f, (d, n) in FILES.items()]
    spark.createDataFrame(manifest, "source_file string, snapshot_date date, line_count long").write.parquet(f"{tmp_path}/hr_feed_manifest.parquet")

    def write(rows: list[tuple]) -> None:
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/hr_feed_lines.parquet")

    return str(tmp_path), write


@pytest.mark.parametrize("stretch", [2, 1 << 16])
def test_one_delivery_or_many_with_restarts_release_the_same(spark, deliver, monkeypatch, stretch):
    monkeypatch.setattr(release, "STRETCH", stretch)
    base, write = deliver
    root = f"{base}/release"
    for part in (DELIVERED[:4], DELIVERED[2:], DELIVERED[:1]):  # the last two repeat lines
        write([row for rows in part for row in rows])
        progress = streaming.stream_snapshot_release(spark, base, root=root)
    assert {tuple(r) for r in progress.collect()} == EXPECTED
    assert {tuple(r) for r in streaming.stream_snapshot_release(spark, base).collect()} == EXPECTED
    released = release.released_snapshots(spark, root).collect()
    assert [r.snapshot_date for r in released] == [JAN]
    held = spark.read.parquet(released[0].folder).collect()
    assert sorted((r.source_file, r.line_no, r.line) for r in held) == sorted((f, n, f"{f}{n}") for f in "ab" for n in range(1, FILES[f][1] + 1))
    assert next(r.received_at for r in held if r.line == "a3") == at(1)
    assert spark.read.parquet(f"{root}/released_log").count() == 1


def test_a_surplus_line_does_not_stand_in_for_a_missing_one(spark, sf0001, tmp_path):
    for table in ("wh_load_log", "wh_employee", "wh_dimension_members", "wh_key_marks", "hr_feed_manifest"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf0001}/{table}.parquet")
    feed = spark.read.parquet(f"{sf0001}/hr_feed_lines.parquet").filter("snapshot_date = '2022-11-18'")
    last = feed.filter("line_no = 2").selectExpr("line_id + 1000000 line_id", "source_file", "snapshot_date", "received_at", "line_no + 1000000 line_no", "line")
    target = str(tmp_path / "hr_feed_lines.parquet")
    feed.filter("line_no != 2").unionByName(last).coalesce(1).write.parquet(target)
    root = str(tmp_path / "stream")
    streaming.stream_feed_loads(spark, str(tmp_path), root=root)
    assert LoadStore(spark, f"{root}/warehouse").latest() is None
    feed.filter("line_no = 2").coalesce(1).write.mode("append").parquet(target)
    loaded = streaming.stream_feed_loads(spark, str(tmp_path), root=root)
    expected = warehouse_jobs.load_snapshot_file(spark, sf0001, snapshot_date="2022-11-18")
    assert loaded.count() == expected.count() > 0 and loaded.exceptAll(expected).isEmpty()
