"""Text files written from the warehouse: what they hold, what stays out, and that they load again."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from starloom.plans import unload, warehouse_jobs
from starloom.plans.load import HEADER
from starloom.plans.model import DIMENSION_NAMES, FACT_KEY_COLUMNS, FACT_SCHEMA, MEMBER_SCHEMA
from starloom.plans.state import published_state

HIRED, LEFT = dt.date(2020, 2, 3), dt.date(2020, 3, 4)
# Made-up employee: emp_id, name, sex, birth date, seven keys, salary, dates, situation, reason and days.
PERSON = dict(
    emp_id=1, name="Ana \"A\" Sá", sex="F", birth_date=dt.date(1980, 1, 2), marital_status_id=1, position_id=1, department_id=1,
    shift_id=1, citizenship_id=1, contract_type_id=1, race_id=1, salary=1234.5, hire_date=HIRED, termination_date=LEFT,
    situation_id=4, termination_reason=None, retention_days=30,
)


# What differs from that person, and why the row is set aside.
ASIDE = [
    ({"name": "a\tb"}, "field_count"), ({"name": "a\nb"}, "line_break"), ({"name": ""}, "changed"),
    ({"termination_reason": "late\r"}, "changed"), ({"termination_reason": "x" * 1001}, "too_long"),
    ({"name": "x" * 51}, "invalid"), ({"salary": -1.0}, "invalid"), ({"salary": float("nan")}, "changed"),
    ({"race_id": 9}, "invalid"), ({"retention_days": 31}, "changed"), ({"hire_date": None}, "changed"),
]
SALARIES = {
    0.0: "0", 5.0: "5", 0.1 + 0.2: "0,30000000000000004", 2e23: "200000000000000000000000", 1e-7: "0,0000001", None: "",
}


def test_lines_and_what_is_set_aside(spark, sf0001):
    people = [{}, {}, {"emp_id": 2}, {"emp_id": 2, "salary": 1.0}, {"emp_id": 2**31}]
    people += [{"emp_id": 10 + i} | change for i, (change, _) in enumerate(ASIDE)]
    people += [{"emp_id": 50 + i, "salary": salary} for i, salary in enumerate(SALARIES)]
    fact = spark.createDataFrame([tuple((PERSON | p).values()) for p in people], FACT_SCHEMA)
    members = spark.createDataFrame([(d, i, f"{d[:7]} {i}", 1, None, None) for d in DIMENSION_NAMES for i in (1, 4)], MEMBER_SCHEMA)
    state = replace(published_state(spark, sf0001), members=members, fact=fact)
    got = sorted(unload.snapshot_lines(state).collect(), key=lambda r: r.emp_id)

    assert got[0].reason is None and got[0].line.split("\t") == [
        "1", "Ana \"A\" Sá", "F", "03/02/2020", "1", "positio 1", "departm 1", "shift 1", "contrac 1", "marital 1",
        "02/01/1980", "citizen 1", "race 1", "1234,5", "04/03/2020", "4", "situati 4", "",
    ]
    assert [(r.emp_id, r.reason) for r in got[1:3]] == [(2, "several_rows")] * 2
    assert [r.reason for r in got if 10 <= r.emp_id < 50] == [reason for _, reason in ASIDE]
    salaries = [r for r in got if 50 <= r.emp_id < 2**31]
    assert [(r.reason, r.line.split("\t")[13]) for r in salaries] == [(None, text) for text in SALARIES.values()]
    assert (got[-1].emp_id, got[-1].reason) == (2**31, "invalid")


def test_files_start_with_the_header_and_load_again(spark, sf0001, tmp_path):
    out = unload.export_snapshot_files(spark, sf0001, root=str(tmp_path / "out"))
    files = list((tmp_path / "out" / "files").glob("part-*"))
    assert files and all(f.read_bytes().startswith(f"{HEADER}\n".encode()) for f in files)
    aside = spark.read.parquet(str(tmp_path / "out" / "set_aside"))
    fact = published_state(spark, sf0001).fact.distinct()
    assert out.count() + aside.count() == fact.count() and out.count() > 0

    loaded = warehouse_jobs.load_text_files(spark, str(tmp_path / "out" / "files"), "2022-12-01", str(tmp_path / "again"))
    kept = [c for c in fact.columns if c not in FACT_KEY_COLUMNS] + ["situation_id"]
    expected = fact.join(out, "emp_id", "left_semi").select(kept)
    assert loaded.count() == out.count() and loaded.select(kept).exceptAll(expected).isEmpty()
