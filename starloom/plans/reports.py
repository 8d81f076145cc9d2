"""Workforce reports over a published warehouse.

``base`` is the folder of the ``wh_`` tables, a warehouse root that loads were
published to, or the folder of one such load, old ones included.

Every report counts distinct emp_ids, so repeated fact rows count once.
Descriptions come from the dimension members by a left join on the key;
members are one smallint key space per dimension, small enough to
broadcast once their size is checked. The fact is the only large input and
is read once per report with only the columns the report needs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import is_leaver, is_still_employed
from starloom.functions.text import reason_key
from starloom.operators.sizing import bounded_broadcast
from starloom.plans.anonymity import blank_rare_details
from starloom.plans.fact import consistent_people, fact_view
from starloom.plans.state import published_state
from starloom.sources.store import LoadStore

AS_OF = dt.date(2022, 11, 18)
HEADCOUNT_BY_LOAD = "snapshot_date date, department_id smallint, department_desc string, employees bigint, still_employed bigint, bad_hires bigint"


def _members(spark: SparkSession, base: str, dimension: str, **renames: str) -> DataFrame:
    m = (
        published_state(spark, base).members
        .filter(F.col("dimension") == dimension)
        .dropDuplicates(["member_id"])
    )
    cols = [F.col(src).alias(dst) for dst, src in renames.items()]
    return bounded_broadcast(m.select(*cols))


def _view(spark: SparkSession, base: str, as_of) -> DataFrame:
    return fact_view(published_state(spark, base).fact, as_of)


def headcount_by_department_retention(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Employees and bad hires per department and retention group."""
    v = _view(spark, base, as_of)
    agg = v.groupBy("department_id", "retention_days_group").agg(
        F.count_distinct("emp_id").alias("employees"),
        F.count_distinct(F.when(F.col("bad_hiring") == 1, F.col("emp_id"))).alias("bad_hires"),
    )
    depts = _members(spark, base, "department", department_id="member_id", department_desc="member_desc")
    return agg.join(depts, "department_id", "left").select(
        F.col("department_id").cast("smallint").alias("department_id"),
        "department_desc",
        "retention_days_group",
        "employees",
        "bad_hires",
    )


def bad_hire_rate_by_position(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per position: employees, bad hires (fired within 60 days) and their rate."""
    v = _view(spark, base, as_of)
    agg = v.groupBy("position_id").agg(
        F.count_distinct("emp_id").alias("employees"),
        F.count_distinct(F.when(F.col("bad_hiring") == 1, F.col("emp_id"))).alias("bad_hires"),
    )
    positions = _members(spark, base, "position", position_id="member_id", position_desc="member_desc")
    return agg.join(positions, "position_id", "left").select(
        F.col("position_id").cast("smallint").alias("position_id"),
        "position_desc",
        "employees",
        "bad_hires",
        (F.col("bad_hires") / F.col("employees")).cast("double").alias("bad_hire_rate"),
    )


def age_group_by_department(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Employees per department and age group, with each group's share of its department."""
    v = _view(spark, base, as_of)
    groups = v.groupBy("department_id", "age_group").agg(F.count_distinct("emp_id").alias("employees"))
    totals = v.groupBy("department_id").agg(F.count_distinct("emp_id").alias("_total"))
    depts = _members(spark, base, "department", department_id="member_id", department_desc="member_desc")
    return (
        groups.join(totals, "department_id")
        .join(depts, "department_id", "left")
        .select(
            F.col("department_id").cast("smallint").alias("department_id"),
            "department_desc",
            "age_group",
            "employees",
            (F.col("employees") / F.col("_total")).cast("double").alias("share"),
        )
    )


def salary_stats_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Per department: headcount, salaried rows, salary total, range and mean."""
    fact = published_state(spark, base).fact.distinct()
    cents = F.round(F.col("salary").cast("decimal(38,10)"), 2).cast("decimal(18,2)")
    agg = fact.groupBy("department_id").agg(
        F.count_distinct("emp_id").alias("employees"),
        F.count("salary").alias("salaried"),
        F.sum(cents).cast("decimal(18,2)").alias("salary_total"),
        F.min("salary").alias("salary_min"),
        F.max("salary").alias("salary_max"),
        F.avg("salary").alias("salary_avg"),
    )
    depts = _members(spark, base, "department", department_id="member_id", department_desc="member_desc")
    return agg.join(depts, "department_id", "left").select(
        F.col("department_id").cast("smallint").alias("department_id"),
        "department_desc",
        "employees",
        "salaried",
        "salary_total",
        "salary_min",
        "salary_max",
        "salary_avg",
    )


def terminations_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Leavers per situation and normalised reason, with each reason's share of its situation."""
    leavers = (
        published_state(spark, base).fact.filter(is_leaver("termination_date"))
        .select("emp_id", "situation_id", reason_key("termination_reason").alias("reason_key"))
    )
    per_reason = leavers.groupBy("situation_id", "reason_key").agg(F.count_distinct("emp_id").alias("leavers"))
    per_situation = leavers.groupBy("situation_id").agg(F.count_distinct("emp_id").alias("_total"))
    return per_reason.join(per_situation, "situation_id").select(
        F.col("situation_id").cast("smallint").alias("situation_id"),
        "reason_key",
        "leavers",
        (F.col("leavers") / F.col("_total")).cast("double").alias("share"),
    )


def hire_cohort_retention(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per hiring year: hires, early leavers, still employed, unknown and bad hires."""
    v = _view(spark, base, as_of).filter(F.col("hire_date").isNotNull())
    days = F.col("retention_days")

    def ids(cond):
        return F.count_distinct(F.when(cond, F.col("emp_id")))

    return v.groupBy(F.year("hire_date").alias("hire_year")).agg(
        F.count_distinct("emp_id").alias("hired"),
        ids(days.between(0, 59)).alias("left_within_60"),
        ids(days.between(0, 365)).alias("left_within_365"),
        ids(is_still_employed("termination_date")).alias("still_employed"),
        ids(F.col("termination_date").isNull()).alias("unknown"),
        ids(F.col("bad_hiring") == 1).alias("bad_hires"),
    ).select(F.col("hire_year").cast("int").alias("hire_year"), "hired", "left_within_60", "left_within_365",
             "still_employed", "unknown", "bad_hires")


def shift_coverage_by_department(spark: SparkSession, base: str) -> DataFrame:
    """People still employed per department and shift, with shift times."""
    active = published_state(spark, base).fact.filter(is_still_employed("termination_date"))
    agg = active.groupBy("department_id", "shift_id").agg(F.count_distinct("emp_id").alias("employees"))
    depts = _members(spark, base, "department", department_id="member_id", department_desc="member_desc")
    shifts = _members(
        spark, base, "shift", shift_id="member_id", shift_desc="member_desc", start_time="start_time", end_time="end_time"
    )
    return agg.join(depts, "department_id", "left").join(shifts, "shift_id", "left").select(
        F.col("department_id").cast("smallint").alias("department_id"),
        F.col("shift_id").cast("smallint").alias("shift_id"),
        "department_desc",
        "shift_desc",
        "start_time",
        "end_time",
        "employees",
    )


def exits_by_situation_and_retention(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Leavers per situation and retention group, with their mean retention in days."""
    v = _view(spark, base, as_of).filter(is_leaver("termination_date")).distinct()
    return v.groupBy("situation_id", "retention_days_group").agg(
        F.count_distinct("emp_id").alias("leavers"),
        F.avg("retention_days").cast("double").alias("mean_retention_days"),
    ).select(F.col("situation_id").cast("smallint").alias("situation_id"), "retention_days_group", "leavers",
             "mean_retention_days")


def implausible_employee_dates(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Employees whose dates cannot all be true, one row per emp_id and issue."""
    f = published_state(spark, base).fact
    as_of_d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    issues = F.array_compact(F.array(
        F.when(F.col("birth_date") > F.col("hire_date"), F.lit("born_after_hire")),
        F.when(
            (F.col("birth_date") <= F.col("hire_date"))
            & (F.floor(F.datediff("hire_date", "birth_date") / F.lit(365.25)) < 15),
            F.lit("hired_under_15"),
        ),
        F.when(is_leaver("termination_date") & (F.col("termination_date") < F.col("hire_date")), F.lit("left_before_hire")),
        F.when(F.col("hire_date") > F.lit(as_of_d), F.lit("hired_after_as_of")),
    ))
    return (
        f.select("emp_id", "birth_date", "hire_date", "termination_date", F.explode(issues).alias("issue"))
        .groupBy("emp_id", "issue")
        .agg(F.min("birth_date").alias("birth_date"), F.min("hire_date").alias("hire_date"),
             F.min("termination_date").alias("termination_date"))
        .select("emp_id", "issue", "birth_date", "hire_date", "termination_date")
    )



def labelled_employees(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Every published employee with labels instead of keys, and the computed columns."""
    v = _view(spark, base, as_of)
    lookups = {
        "position": {"position_desc": "member_desc", "_own_department": "parent_id"},
        "department": {"department_desc": "member_desc"},
        "shift": {"shift_desc": "member_desc", "shift_start_time": "start_time", "shift_end_time": "end_time"},
        "contract_type": {"contract_type_desc": "member_desc"},
        "marital_status": {"marital_status_desc": "member_desc"},
        "citizenship": {"citizenship_desc": "member_desc"},
        "race": {"race_desc": "member_desc"},
        "situation": {"situation_desc": "member_desc"},
    }
    for name, columns in lookups.items():
        v = v.join(_members(spark, base, name, **{f"{name}_id": "member_id"}, **columns), f"{name}_id", "left")
    own = _members(spark, base, "department", _own_department="member_id", position_department_desc="member_desc")
    return v.join(own, "_own_department", "left").select(
        "emp_id", "name", "sex", "birth_date", "salary", "hire_date", "termination_date", "termination_reason",
        "position_desc", "position_department_desc", "department_desc", "shift_desc", "shift_start_time", "shift_end_time",
        "contract_type_desc", "marital_status_desc", "citizenship_desc", "race_desc", "situation_desc",
        "retention_days", "age", "age_group", "retention_days_group", "bad_hiring",
    )


def release_anonymous_workforce(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """People without names or ids, each with the same shown details as at least nine others.

    Details are blanked as ``*`` where they would single someone out; who
    stays too rare is left out, as are ids with contradicting rows.
    """
    people = fact_view(consistent_people(published_state(spark, base).fact), as_of)
    for name in ("department", "race", "marital_status", "citizenship"):
        people = people.join(_members(spark, base, name, **{f"{name}_id": "member_id", f"{name}_desc": "member_desc"}), f"{name}_id", "left")
    order = ["citizenship_desc", "marital_status_desc", "race_desc", "sex", "age_group", "department_desc"]
    return blank_rare_details(people, order).select(
        "department_desc", "age_group", "sex", "race_desc", "marital_status_desc", "citizenship_desc", "retention_days_group", "bad_hiring"
    )


def headcount_by_load(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per load ever published below ``root`` and department: employees, those still employed, and bad hires.

    Each load is read from its own tables, so later loads never change its
    rows. A department without employees has a row as long as it is a member.
    """
    loads = LoadStore(spark, root).markers().select("folder", "snapshot_date").collect()
    if not loads:
        return spark.createDataFrame([], HEADCOUNT_BY_LOAD)
    states = [(F.lit(r.snapshot_date).alias("snapshot_date"), published_state(spark, r.folder)) for r in loads]
    fact = reduce(DataFrame.unionByName, [fact_view(s.fact, as_of).select("department_id", "emp_id", "termination_date", "bad_hiring", date) for date, s in states])
    departments = reduce(DataFrame.unionByName, [
        s.dimension("department").select(date, F.col("member_id").alias("department_id"), F.col("member_desc").alias("department_desc"))
        for date, s in states
    ])

    # Employees are made distinct once, by one shuffle of their ids, for all three counts.
    people = fact.groupBy("snapshot_date", "department_id", "emp_id").agg(
        F.max(is_still_employed("termination_date")).alias("still"), F.max(F.col("bad_hiring") == 1).alias("bad")
    )
    counts = people.groupBy("snapshot_date", "department_id").agg(
        F.count("emp_id").alias("employees"),
        F.count(F.when(F.col("still"), F.col("emp_id"))).alias("still_employed"),
        F.count(F.when(F.col("bad"), F.col("emp_id"))).alias("bad_hires"),
    )
    return departments.join(counts, ["snapshot_date", "department_id"], "full_outer").fillna(0, ["employees", "still_employed", "bad_hires"])
