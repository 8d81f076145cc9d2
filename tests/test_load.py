"""Whole loads on small hand-built snapshots: keys, repeated loads and failures.

The people below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans.fact import fact_view
from starloom.plans.load import SnapshotInput, SnapshotLoad, run_load
from starloom.plans.model import STAGED_FIELDS, STAGED_SCHEMA
from starloom.plans.state import empty_state
from starloom.sources.store import LoadStore, shared_folder

AS_OF = dt.date(2022, 11, 18)
SITUATIONS = {"1": "Active", "2": "On Leave", "3": "Resigned", "4": "Fired"}

# emp_id, hire, position, department, shift, birth, salary, termination, situation
GOLDEN = [
    ("1", "01/01/2020", "Accountant I", "Admin", "First Shift", "05/03/1990", "1 234,56", "01/01/1900", "1"),
    ("2", "01/01/2021", "Accountant I", "Sales", "Second Shift", "18/11/2002", "2500", "01/03/2021", "4"),
    ("3", "01/01/2021", "Seller", "Sales", "Third Shift", "18/11/1992", "2500.5", "02/03/2021", "4"),
    ("4", "01/01/2021", "Seller", "sales ", "Flex Shift", "18/11/1942", "1,234", "01/01/2022", "3"),
    ("5", "1/1/2021", "Technician", "Production", "First Shift", "01/01/2010", None, "02/01/2022", "3"),
    ("6", "01/01/2021", "Technician", "Production", "First Shift", None, "900,00", None, "2"),
    ("7", "01/01/2020", "Technician", "Production", "First Shift", "18/11/2007", " ", " ", "4"),
]


def staged_rows(spark, rows):
    out = []
    for emp, hire, pos, dept, shift, birth, salary, term, sit in rows:
        rec = {
            "emp_id": emp, "employee_name": "Person", "sex": "F", "hire_date": hire, "position_id": "99",
            "position_desc": pos, "department_desc": dept, "shift_desc": shift,
            "contract_type_desc": "Full-time", "marital_status_desc": "Single", "birth_date": birth,
            "citizenship_desc": "Citizen", "race_desc": "Group 0", "salary": salary, "termination_date": term,
            "situation_id": sit, "situation_desc": SITUATIONS.get(sit, "Suspended"), "termination_reason": None,
        }
        out.append(tuple(["golden.txt"] + [rec[f] for f in STAGED_FIELDS]))
    return spark.createDataFrame(out, STAGED_SCHEMA)


def snap(spark, rows, day=1):
    return SnapshotInput(staged_rows(spark, rows), dt.date(2022, 1, day), "staged", source_path="golden/")


def members(state, dimension):
    return {r.member_desc: (r.member_id, r.parent_id) for r in state.dimension(dimension).collect()}


def marks(state):
    return {r.dimension: r.high_water for r in state.marks.collect()}


@pytest.fixture()
def store(spark):
    return LoadStore(spark, shared_folder(spark, "test-load"))


def test_first_load_matches_golden_keys_and_measures(spark, store):
    out = run_load(spark, store, empty_state(spark), snap(spark, GOLDEN))
    assert out.status == "published"
    s = out.state
    assert members(s, "department") == {"Admin": (1, None), "Production": (2, None), "Sales": (3, None)}
    assert members(s, "position") == {"Accountant I": (1, 1), "Seller": (2, 3), "Technician": (3, 2)}
    shifts = {r.member_desc: (r.member_id, r.start_time, r.end_time) for r in s.dimension("shift").collect()}
    assert shifts == {
        "First Shift": (1, "07:00:00", "15:00:00"),
        "Flex Shift": (2, None, None),
        "Second Shift": (3, "15:00:00", "23:00:00"),
        "Third Shift": (4, "23:00:00", "07:00:00"),
    }
    view = {r.emp_id: r for r in fact_view(s.fact, AS_OF).collect()}
    expected = {
        1: (1, 1, 1, 1234.56, 32, "30-39", -43829, "Still Employeed", 0),
        2: (3, 1, 3, 2500.0, 20, "20-29", 59, "Less than 60 days", 1),
        3: (3, 2, 4, 2500.5, 29, "20-29", 60, "Between 60 and 365 days", 0),
        4: (3, 2, 2, 1.234, 80, ">80", 365, "Between 60 and 365 days", 0),
        5: (2, 3, 1, None, 12, "Not Informed", 366, "Greater than 365 days", 0),
        6: (2, 3, 1, 900.0, None, "Not Informed", None, None, 0),
        7: (2, 3, 1, 0.0, 15, "15-19", -43829, "Still Employeed", 1),
    }
    for emp, exp in expected.items():
        r = view[emp]
        got = (r.department_id, r.position_id, r.shift_id, r.salary, r.age, r.age_group, r.retention_days,
               r.retention_days_group, r.bad_hiring)
        assert got == exp, emp
    assert marks(s)["department"] == 3 and marks(s)["situation"] == 4


def test_reload_changes_nothing_then_members_move_retire_and_return(spark, store):
    first = run_load(spark, store, empty_state(spark), snap(spark, GOLDEN))
    again = run_load(spark, store, first.state, snap(spark, GOLDEN, 2))
    assert sorted(again.state.members.collect()) == sorted(first.state.members.collect())
    assert marks(again.state) == marks(first.state)
    assert sorted(again.state.fact.collect()) == sorted(first.state.fact.collect())

    moved = [r for r in GOLDEN if r[0] in ("1", "2")] + [
        tuple(v if i != 3 else "Retail" for i, v in enumerate(r)) for r in GOLDEN if r[0] in ("3", "4")
    ]
    third = run_load(spark, store, again.state, snap(spark, moved, 3))
    assert third.status == "published"
    assert members(third.state, "department") == {"Admin": (1, None), "Sales": (3, None), "Retail": (4, None)}
    assert members(third.state, "position") == {"Accountant I": (1, 1), "Seller": (2, 4)}

    fourth = run_load(spark, store, third.state, snap(spark, GOLDEN, 4))
    assert members(fourth.state, "department") == {"Admin": (1, None), "Sales": (3, None), "Production": (5, None)}
    assert members(fourth.state, "position") == {"Accountant I": (1, 1), "Seller": (2, 3), "Technician": (4, 5)}
    assert marks(fourth.state)["department"] == 5


@pytest.mark.parametrize(
    "change, check",
    [
        (lambda rows: rows + [rows[0]], "check_merge_cardinality"),
        (lambda rows: rows + [("8",) + rows[2][1:3] + ("Production",) + rows[2][4:]], "check_merge_cardinality"),
        (lambda rows: [rows[0][:4] + ("",) + rows[0][5:]] + rows[1:], "check_required_keys"),
        (lambda rows: [rows[0][:4] + ("Sixteen-char shf",) + rows[0][5:]] + rows[1:], "check_column_bounds"),
        (lambda rows: [rows[0][:5] + ("31/02/2020",) + rows[0][6:]] + rows[1:], "conversion_failures"),
        (lambda rows: [rows[0][:6] + ("1.234,56",) + rows[0][7:]] + rows[1:], "conversion_failures"),
        (lambda rows: [("abc",) + rows[0][1:]] + rows[1:], "conversion_failures"),
    ],
)
def test_failing_load_publishes_nothing(spark, store, change, check):
    first = run_load(spark, store, empty_state(spark), snap(spark, GOLDEN))
    before = store.latest()
    plan = SnapshotLoad(spark, first.state, snap(spark, change(list(GOLDEN)), 2))
    assert check in {r.check for r in plan.violations().collect()}
    out = run_load(spark, store, first.state, snap(spark, change(list(GOLDEN)), 2))
    assert out.status == "failed"
    assert store.latest().load_id == before.load_id
    assert sorted(out.state.fact.collect()) == sorted(first.state.fact.collect())


def test_empty_snapshot_is_refused(spark, store):
    empty = SnapshotInput(staged_rows(spark, []).limit(0), dt.date(2022, 1, 1), "staged", source_path="golden/")
    checks = {r.check for r in SnapshotLoad(spark, empty_state(spark), empty).violations().collect()}
    assert checks == {"empty_snapshot"}


def test_key_order_does_not_depend_on_row_order_or_partitioning(spark, store):
    rows = staged_rows(spark, list(reversed(GOLDEN))).repartition(5)
    out = run_load(spark, store, empty_state(spark), SnapshotInput(rows, dt.date(2022, 1, 1), "staged"))
    assert members(out.state, "department") == {"Admin": (1, None), "Production": (2, None), "Sales": (3, None)}
    assert out.state.fact.filter(F.col("emp_id") == 3).first().position_id == 2
