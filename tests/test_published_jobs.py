"""Jobs that write: what lies in their folders, and streams whose files come in parts, late or twice."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom.functions.convert import parse_decimal_comma, parse_emp_id
from starloom.plans import feed_jobs, history, reports, warehouse_jobs
from starloom.plans.state import FACT_TABLE, MARKS_TABLE, MEMBERS_TABLE
from starloom.sources.feed import read_delimited, strip_cr
from starloom.sources.store import LoadStore
from starloom.sources.tables import read_if_present
from starloom.streaming import jobs as streaming


@pytest.fixture
def delivery(spark, sf0001, tmp_path):
    """The small tables with an empty folder for feed lines, and a function that delivers lines there as one file."""
    for name in os.listdir(sf0001):
        if name != "hr_feed_lines.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    lines = spark.read.parquet(f"{sf0001}/hr_feed_lines.parquet")

    def deliver(condition: str) -> None:
        lines.filter(condition).coalesce(1).write.mode("append").parquet(str(tmp_path / "hr_feed_lines.parquet"))

    return str(tmp_path), deliver


def test_a_snapshot_in_parts_is_loaded_once_and_whole(spark, delivery, sf0001, tmp_path):
    base, deliver = delivery
    root = str(tmp_path / "stream")
    store = LoadStore(spark, f"{root}/warehouse")
    first, rest = "snapshot_date = '2022-11-18' and line_no <= 20", "snapshot_date = '2022-11-18' and line_no > 20"
    deliver(first)
    streaming.stream_feed_loads(spark, base, root=root)
    assert store.latest() is None
    deliver(first)
    deliver(rest)
    loaded = streaming.stream_feed_loads(spark, base, root=root)
    expected = warehouse_jobs.load_snapshot_file(spark, sf0001, snapshot_date="2022-11-18")
    assert loaded.count() == expected.count() > 0
    assert loaded.exceptAll(expected).isEmpty()
    deliver(first)
    assert streaming.stream_feed_loads(spark, base, root=root).count() == expected.count()
    assert store.markers().count() == 1


def test_file_quality_does_not_depend_on_batches(spark, delivery, sf0001, tmp_path):
    base, deliver = delivery
    for condition in ("line_no <= 3", "line_no > 3 and line_no % 2 = 0", "line_no > 3 and line_no % 2 = 1"):
        deliver(f"snapshot_date = '2022-10-15' and {condition}")
    parts = streaming.stream_file_quality(spark, base, root=str(tmp_path / "quality")).collect()
    whole = streaming.stream_file_quality(spark, sf0001).filter("snapshot_date = '2022-10-15'").collect()
    assert sorted(parts) == sorted(whole) and sum(r.duplicate_lines for r in whole) > 0


def test_syncs_and_merges_write_what_they_return(spark, sf0001, tmp_path):
    root = str(tmp_path)
    races = warehouse_jobs.sync_race_dim(spark, sf0001, root=root)
    store = LoadStore(spark, f"{root}/dimensions/race")
    assert races.count() == store.read(store.latest(), MEMBERS_TABLE).count() > 0
    assert store.read(store.latest(), MARKS_TABLE).count() == 1
    fact = warehouse_jobs.merge_fact_employee(spark, sf0001, root=root)
    assert fact.count() > 0 and LoadStore(spark, f"{root}/fact").latest() is not None
    assert LoadStore(spark, root).latest() is None
    warehouse_jobs.merge_fact_employee(spark, sf0001, snapshot_date="2022-03-01", root=f"{root}/failed")
    assert LoadStore(spark, f"{root}/failed/fact").latest() is None
    for failing in ("position", "situation"):  # a title in two departments, an id with two labels
        sync = getattr(warehouse_jobs, f"sync_{failing}_dim")
        rows = spark.read.parquet(f"{sf0001}/hr_staged_rows.parquet").filter("snapshot_date = '2022-03-01'")
        odd = rows.limit(1).withColumns({"situation_desc": F.lit("Elsewhere"), "department_desc": F.lit("Elsewhere")})
        base = f"{root}/two-{failing}"
        rows.unionByName(odd).write.parquet(f"{base}/hr_staged_rows.parquet")
        for table in ("wh_employee", "wh_dimension_members", "wh_key_marks"):
            os.symlink(f"{sf0001}/{table}.parquet", f"{base}/{table}.parquet")
        assert sync(spark, base, snapshot_date="2022-03-01", root=root).isEmpty()
        assert LoadStore(spark, f"{root}/dimensions/{failing}").latest() is None
    rejects = feed_jobs.quarantine_feed_lines(spark, sf0001, root=root)
    assert rejects.count() > 0 and os.listdir(f"{root}/rejects")


def test_only_one_carriage_return_is_lost_and_none_is_a_digit(spark, tmp_path):
    row = spark.createDataFrame([("a\r\r", "12\r", "1,5\n")], "line string, id string, salary string")
    got = row.select(strip_cr(F.col("line")), parse_emp_id("id"), parse_decimal_comma("salary")).first()
    assert tuple(got) == ("a\r", None, None)
    path = tmp_path / "feed.txt"
    path.write_bytes(b"x\ty\r\n1\ra\tb\r\n\r\n2\t\r\n3\r\n")
    rows = read_delimited(spark, str(path), ["x", "y"]).collect()
    assert [(r.x, r.y) for r in rows if r._corrupt_record is None] == [("1\ra", "b"), ("2", None)]
    assert [r._corrupt_record for r in rows if r._corrupt_record is not None] == ["3"]


def test_only_a_missing_path_reads_as_empty(spark, tmp_path):
    assert read_if_present(lambda: spark.read.parquet(f"{tmp_path}/none"), spark.range(0).schema).count() == 0
    with pytest.raises(AnalysisException):
        read_if_present(lambda: spark.range(1).select("nope"), spark.range(0).schema)


def test_groups_without_usable_ids_are_listed(spark, sf0001, tmp_path):
    """Three people and a NULL that moves to the next column between two snapshots."""
    rows = spark.read.parquet(f"{sf0001}/hr_staged_rows.parquet")
    one = rows.filter("snapshot_date = '2021-01-01'").limit(1).withColumn("emp_id", F.lit("7")).withColumn("employee_name", F.lit("A")).withColumn("sex", F.lit(None).cast("string"))
    moved = one.withColumn("sex", F.lit("A")).withColumn("employee_name", F.lit(None).cast("string")).withColumn("snapshot_date", F.lit("2021-02-01").cast("date"))
    nobody = one.withColumn("emp_id", F.lit("abc")).withColumn("department_desc", F.lit("Ghosts"))
    one.unionByName(moved).unionByName(nobody).write.parquet(f"{tmp_path}/hr_staged_rows.parquet")
    trend = {(str(r.snapshot_date), r.department_key): r.active + r.leavers + r.unknown for r in history.monthly_headcount_trend(spark, str(tmp_path)).collect()}
    assert trend[("2021-01-01", "ghosts")] == 0 and sum(trend.values()) == 2
    counts = history.snapshot_change_counts(spark, str(tmp_path)).first()
    assert (counts.changed, counts.unchanged) == (1, 0)


def test_markers_tell_what_each_load_wrote(spark, sf0001, tmp_path):
    root = str(tmp_path / "warehouse")
    report = warehouse_jobs.load_history_report(spark, sf0001, root=root).collect()
    store = LoadStore(spark, root)
    assert len(report) == 9 * store.markers().count() > 0
    for folder in {r.load_folder for r in report}:
        rows = {r.table_name: r for r in report if r.load_folder == folder}
        members = spark.read.parquet(f"{root}/{folder}/{MEMBERS_TABLE}").groupBy("dimension").count()
        marks = spark.read.parquet(f"{root}/{folder}/{MARKS_TABLE}")
        assert {r[0]: r[1] for r in members.collect()} == {n: r.row_count for n, r in rows.items() if n != "employee" and r.row_count}
        assert {r.dimension: r.high_water for r in marks.collect()} == {n: r.high_water for n, r in rows.items() if n != "employee"}
        assert rows["employee"].row_count == spark.read.parquet(f"{root}/{folder}/{FACT_TABLE}").count()
        assert rows["employee"].high_water is None
    again = warehouse_jobs.load_history_report(spark, sf0001, root=root).collect()
    assert sorted(again) == sorted(report)


def test_reports_answer_for_every_published_load(spark, sf0001, tmp_path):
    root = str(tmp_path / "warehouse")
    for date in ("2021-01-01", "2022-10-01"):
        warehouse_jobs.load_staged_snapshot(spark, sf0001, snapshot_date=date, root=root)
    report = reports.headcount_by_load(spark, root).collect()
    for marker in LoadStore(spark, root).markers().collect():
        own = {r.department_id: (r.department_desc, r.employees, r.bad_hires) for r in report if r.snapshot_date == marker.snapshot_date}
        wanted = {}
        for r in reports.headcount_by_department_retention(spark, marker.folder).collect():
            _, employees, bad = wanted.get(r.department_id, (None, 0, 0))
            wanted[r.department_id] = (r.department_desc, employees + r.employees, bad + r.bad_hires)
        assert own == wanted and sum(n for _, n, _ in own.values()) == spark.read.parquet(f"{marker.folder}/{FACT_TABLE}").count()
    newest = reports.headcount_by_department_retention(spark, root).collect()
    assert sorted(newest, key=str) == sorted(reports.headcount_by_department_retention(spark, LoadStore(spark, root).latest().folder).collect(), key=str)
    assert reports.headcount_by_load(spark, f"{root}/none").count() == 0
