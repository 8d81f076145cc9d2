"""A replay of a whole history gives what loading its snapshots one after the other gives."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import replay as replays
from starloom.plans.load import feed_input, run_load, snapshot_dates, staged_input
from starloom.plans.model import STAGED_FIELDS
from starloom.plans.reports import headcount_by_load
from starloom.plans.state import FACT_TABLE, MARKS_TABLE, MEMBERS_TABLE, empty_state, published_state
from starloom.plans.staging import faults, has_fault, typed
from starloom.plans.warehouse_jobs import replay_snapshot_history
from starloom.sources.store import LoadStore

PERSON = {
    "employee_name": "Made Up", "sex": "F", "hire_date": "01/02/2019", "position_id": "1", "position_desc": "Clerk",
    "department_desc": "Sales", "shift_desc": "First Shift", "contract_type_desc": "Full", "marital_status_desc": "Single",
    "birth_date": "3.4.1980", "citizenship_desc": "None", "race_desc": "Other", "salary": "1 000,5", "termination_date": " ",
    "situation_id": "1", "situation_desc": "Active", "termination_reason": None,
}


def _row(emp_id=1, **changes) -> list:
    person = PERSON | {"emp_id": str(emp_id)} | changes
    return [person[f] for f in STAGED_FIELDS]


# Made-up people. Departments leave and come back, a label changes, and three snapshots cannot load.
ARCHIVED = {
    "2020-01-01": [_row(1), _row(2, department_desc="Admin", position_desc="Head"), _row(3, position_desc="Accountant I")],
    "2020-02-01": [_row(1, department_desc="SALES ", salary="2000"), _row(4, situation_id="2", situation_desc="Left")],
    "2020-03-01": [_row(1), _row(1)],
    "2020-04-01": [_row(1), _row(2, department_desc="admin", position_desc="Head"), _row(4, situation_id="2", situation_desc="Gone")],
    "2020-05-01": [_row(1), _row(3, position_desc="Accountant I")],
    "2020-06-01": [_row(1), _row(5, department_desc="Legal", position_desc="Counsel", shift_desc="Night")],
}
DELIVERED = {
    "2020-07-01": [_row(1), _row(2, hire_date="31/02/2019")],
    "2020-08-01": [_row(2), _row(5, termination_date="1-7-2020", situation_id="2", situation_desc="Gone"), ["too", "short"]],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("history"))
    rows = [(dt.date.fromisoformat(d), "file", *r) for d, people in ARCHIVED.items() for r in people]
    schema = "snapshot_date date, source_file string, " + ", ".join(f"{f} string" for f in STAGED_FIELDS)
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/hr_staged_rows.parquet")
    lines = [
        (dt.date.fromisoformat(d), f"{d}.txt", dt.datetime(2020, 9, 1), n, "\t".join(v or "" for v in r))
        for d, people in DELIVERED.items() for n, r in enumerate([["header"], *people], start=1)
    ]
    feed = spark.createDataFrame(lines, "snapshot_date date, source_file string, received_at timestamp, line_no int, line string")
    feed.write.parquet(f"{root}/hr_feed_lines.parquet")
    return root


def _tables(spark, store: LoadStore) -> list:
    out = []
    for m in store.markers().orderBy("load_id").collect():
        state = published_state(spark, m.folder)
        frames = state.members, state.marks.drop("saved_at"), state.fact
        out.append((m.load_id, m.base_load_id, m.snapshot_date, m.source, m.measures, [sorted(map(repr, f.collect())) for f in frames]))
    return out


def test_replay_publishes_what_single_loads_publish(spark, base, tmp_path):
    staged, feed = spark.read.parquet(f"{base}/hr_staged_rows.parquet"), spark.read.parquet(f"{base}/hr_feed_lines.parquet")
    single = LoadStore(spark, f"{tmp_path}/single")
    state, last, size, expected = empty_state(spark), None, 0, []
    snapshots = [staged_input(staged, d) for d in snapshot_dates(staged)] + [feed_input(feed, d) for d in snapshot_dates(feed)]
    for snap in snapshots:
        out = run_load(spark, single, state, snap, base_load_id=last, count_actions=True)
        state, last, size = out.state, out.load_id or last, out.counts.get("fact_rows", size)
        expected.append((snap.snapshot_date, snap.source, out.status, size, *[out.counts.get(k, 0) for k in ("inserted", "updated", "deleted")]))
    assert {r[2] for r in expected} == {"published", "failed"}

    rows = replay_snapshot_history(spark, base, f"{tmp_path}/whole").collect()
    assert [tuple(r) for r in rows] == expected
    assert _tables(spark, LoadStore(spark, f"{tmp_path}/whole")) == _tables(spark, single)


def test_replay_reads_the_archive_equally_often_for_any_number_of_snapshots(spark, base, tmp_path):
    staged, feed = spark.read.parquet(f"{base}/hr_staged_rows.parquet"), spark.read.parquet(f"{base}/hr_feed_lines.parquet")

    def reads(dates: list) -> int:
        rows = staged.filter(F.col("snapshot_date").isin(dates))
        read = spark.sparkContext.accumulator(0)

        def seen(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        counted = rows.mapInArrow(seen, rows.schema)
        replays.replay(spark, LoadStore(spark, f"{tmp_path}/{len(dates)}"), counted, dates, feed.limit(0), [])
        return read.value / rows.count()

    dates = snapshot_dates(staged)
    assert reads(dates) == reads(dates[:2])


def test_a_row_has_a_fault_when_any_is_listed(spark):
    changes = [
        {}, {"emp_id": "x"}, {"emp_id": "2147483648"}, {"salary": "1d"}, {"situation_id": None}, {"race_desc": " "}, {"sex": "FF"},
        {"department_desc": None}, {"termination_reason": "x" * 1001}, {"shift_desc": "x" * 15 + "  "}, {"birth_date": "30/02/2000"},
    ]
    rows = spark.createDataFrame([_row(**c) for c in changes], ", ".join(f"{f} string" for f in STAGED_FIELDS))
    got = typed(rows).select(has_fault().alias("any"), (F.size(faults()) > 0).alias("listed")).collect()
    assert [r["any"] for r in got] == [r.listed for r in got]
    assert {r["any"] for r in got} == {True, False}


def test_headcount_by_load_makes_employees_distinct_once(spark, tmp_path, capsys):
    state = empty_state(spark)
    tables = {MEMBERS_TABLE: state.members, MARKS_TABLE: state.marks, FACT_TABLE: state.fact}
    LoadStore(spark, str(tmp_path)).publish(tables, dt.date(2020, 1, 1), "staged")
    headcount_by_load(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Expand" not in plan  # an Expand copies every row for each distinct count
