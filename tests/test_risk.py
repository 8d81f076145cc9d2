"""The early-dismissal model finds a planted signal on held-out hires.

All people below are made up for the test: hires into one title are
usually fired within weeks, hires into the others rarely.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starloom.plans import warehouse_jobs
from starloom.plans.model import FACT_COLUMNS, FACT_SCHEMA, MARK_SCHEMA, MEMBER_SCHEMA, STAGED_FIELDS
from starloom.plans.risk import early_dismissal_risk_model, fit_risk_model, training_examples

BEGIN, SNAPSHOT = dt.date(2021, 1, 1), dt.date(2022, 6, 1)
SCHEMA = "snapshot_date date, source_file string, " + ", ".join(f"{f} string" for f in STAGED_FIELDS)


def made_up_rows(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        title = rnd.choice(["Picker I", "Clerk II", "Analyst I", "Driver I"])
        risky = title == "Picker I"
        hire = dt.date(2021, 1, 1) + dt.timedelta(days=rnd.randrange(300))
        fired = rnd.random() < (0.85 if risky else 0.05)
        term = hire + dt.timedelta(days=rnd.randrange(5, 50)) if fired else dt.date(1900, 1, 1)
        rec = {
            "emp_id": str(1000 + i), "employee_name": "Person", "sex": "F",
            "hire_date": hire.strftime("%d/%m/%Y"), "position_id": "1", "position_desc": title,
            "department_desc": rnd.choice(["Ops", "Admin"]), "shift_desc": "First Shift",
            "contract_type_desc": "Full-time", "marital_status_desc": "Single",
            "birth_date": dt.date(1980 + rnd.randrange(20), 1, 1).strftime("%d/%m/%Y"),
            "citizenship_desc": "National", "race_desc": "Group A",
            "salary": str(30000 + rnd.randrange(20000)), "termination_date": term.strftime("%d/%m/%Y"),
            "situation_id": "4" if fired else "1", "situation_desc": "Fired" if fired else "Active",
            "termination_reason": None,
        }
        rows.append(tuple([SNAPSHOT, "made_up.txt"] + [rec[f] for f in STAGED_FIELDS]))
    return [(BEGIN, "made_up.txt", *[None] * len(STAGED_FIELDS)), *rows]


def listing(date: dt.date, **fields: str):
    return (date, "made_up.txt", *[fields.get(f) for f in STAGED_FIELDS])


def test_examples_describe_the_hire_and_take_the_outcome_from_the_last_listing(spark):
    fired = {"emp_id": "1", "hire_date": "10/01/2021", "department_desc": "Ops"}
    rows = [
        listing(BEGIN, emp_id="9", hire_date="01/06/2019", situation_id="1"),  # hired before the archive began
        listing(dt.date(2021, 2, 1), **fired, position_desc="Clerk I", salary="100", situation_id="1"),
        listing(dt.date(2021, 6, 1), **fired, position_desc="Clerk II", salary="900", situation_id="4", termination_date="20/02/2021"),
        listing(dt.date(2021, 6, 1), emp_id="9", hire_date="01/06/2019", situation_id="1"),
        listing(dt.date(2021, 6, 1), emp_id="2", hire_date="20/05/2021", situation_id="1"),  # outcome still open
    ]
    found = training_examples(spark.createDataFrame(rows, SCHEMA)).select("emp_id", "position", "salary", "label").collect()
    assert [tuple(r) for r in found] == [(1, "clerk i", 100.0, 1.0)]


def test_each_recent_hire_is_scored_once_and_the_risky_title_higher(spark, tmp_path):
    spark.createDataFrame(made_up_rows(400, 3), SCHEMA).write.parquet(f"{tmp_path}/hr_staged_rows.parquet")
    titles = [("position", 1, "Picker I"), ("position", 2, "Clerk II")]
    members = spark.createDataFrame([(*t, None, None, None) for t in titles], MEMBER_SCHEMA)
    members.write.parquet(f"{tmp_path}/wh_dimension_members.parquet")
    spark.createDataFrame([("position", 2, None)], MARK_SCHEMA).write.parquet(f"{tmp_path}/wh_key_marks.parquet")
    people = [{"emp_id": i, "position_id": k, "hire_date": dt.date(2022, 11, 1), "birth_date": dt.date(1990, 1, 1),
               "termination_date": dt.date(1900, 1, 1), "salary": 40000.0} for i, k in ((1, 1), (1, 1), (2, 2))]
    fact = spark.createDataFrame([tuple(p.get(c) for c in FACT_COLUMNS) for p in people], FACT_SCHEMA)
    fact.write.parquet(f"{tmp_path}/wh_employee.parquet")
    risk = [(r.emp_id, r.risk) for r in early_dismissal_risk_model(spark, str(tmp_path)).orderBy("emp_id").collect()]
    assert [i for i, _ in risk] == [1, 2]
    assert risk[0][1] > 0.5 > risk[1][1]


def test_model_ranks_planted_risk_on_held_out_hires(spark):
    staged = spark.createDataFrame(made_up_rows(600, 7), SCHEMA)
    examples = training_examples(staged).fillna({"department": "(none)", "position": "(none)",
                                                  "contract_type": "(none)", "shift": "(none)",
                                                  "marital_status": "(none)"})
    train, test = examples.randomSplit([0.7, 0.3], seed=11)
    model = fit_risk_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.85
    assert examples.filter(F.col("label") == 1).count() > 50


def test_risk_is_scored_in_a_session_that_has_published_a_load(spark, sf0001):
    assert warehouse_jobs.load_staged_snapshot(spark, sf0001).count() > 0
    assert all(0 <= r.risk <= 1 for r in early_dismissal_risk_model(spark, sf0001).collect())
