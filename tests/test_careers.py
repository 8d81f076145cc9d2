"""Assignment periods and tenure curves of a few made-up people."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.operators.sizing import TASK_ROWS, spread_by
from starloom.plans import careers
from starloom.plans.model import STAGED_FIELDS

JAN, FEB, MAR, APR = (dt.date(2021, m, 1) for m in (1, 2, 3, 4))
SCHEMA = "snapshot_date date, source_file string, " + ", ".join(f"{f} string" for f in STAGED_FIELDS)


def stage(spark, folder, rows):
    listed = [(date, "made_up.txt", *[fields.get(f) for f in STAGED_FIELDS]) for date, fields in rows]
    spark.createDataFrame(listed, SCHEMA).write.parquet(f"{folder}/hr_staged_rows.parquet")
    return str(folder)


def test_periods_end_at_changes_and_absences_but_not_at_repeated_rows(spark, tmp_path):
    clerk, driver = {"emp_id": "1", "position_desc": "Clerk"}, {"emp_id": "1", "position_desc": "Driver"}
    back = {"emp_id": "2", "position_desc": "Clerk"}
    rows = [(JAN, clerk), (FEB, clerk), (FEB, driver), (MAR, clerk | {"position_desc": "CLERK  "}), (APR, driver),
            (JAN, back), (MAR, back), (APR, back), (APR, back)]
    found = careers.employee_assignment_history(spark, stage(spark, tmp_path, rows)).orderBy("emp_id", "valid_from")
    assert [tuple(r)[:4] for r in found.collect()] == [
        (1, JAN, APR, "clerk"), (1, APR, None, "driver"), (2, JAN, FEB, "clerk"), (2, MAR, None, "clerk"),
    ]


def test_people_still_employed_count_as_at_risk_until_last_seen(spark, tmp_path):
    hired = {"hire_date": "01/01/2021", "department_desc": "Ops"}
    rows = [(JAN, {}), (APR, hired | {"emp_id": "1", "termination_date": "11/01/2021"}),
            (APR, hired | {"emp_id": "2", "termination_date": "31/01/2021"}),
            (APR, hired | {"emp_id": "3"}),
            (APR, hired | {"emp_id": "4", "hire_date": "12/12/2020"})]  # at risk from day 20 of tenure
    found = careers.tenure_survival_curve(spark, stage(spark, tmp_path, rows)).orderBy("tenure_days").collect()
    assert [tuple(r)[:4] for r in found] == [("ops", 10, 3, 1), ("ops", 30, 3, 1)]
    assert [r.survival for r in found] == pytest.approx([2 / 3, 4 / 9])


def test_more_people_are_spread_over_more_tasks(spark):
    people = spark.range(100).withColumnRenamed("id", "emp_id")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread_by(people, "emp_id", rows=100).rdd.getNumPartitions() == tasks
    assert spread_by(people, "emp_id", rows=5 * tasks * TASK_ROWS).rdd.getNumPartitions() == 5 * tasks
