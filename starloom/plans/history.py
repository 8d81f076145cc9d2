"""History jobs across the archived monthly snapshots.

Consecutive snapshots are paired through a small table of snapshot dates
(one row per snapshot, broadcast after a size check); every comparison is
then an equi-join or a window keyed by employee, title or member, so the
work spreads by key and never gathers one snapshot into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.convert import SENTINEL_DATE, parse_decimal_comma, parse_dmy_date, parse_emp_id, parse_smallint
from starloom.functions.text import is_blank, member_key, norm
from starloom.operators.members import explode_members
from starloom.operators.sizing import bounded_broadcast
from starloom.plans.model import DIMENSIONS, STAGED_FIELDS
from starloom.sources.tables import read_table

# Fields compared when deciding whether an employee changed between snapshots.
_TEXT_AS_GIVEN = ["employee_name", "sex", "termination_reason"]
_CONVERTED = {
    "hire_date": parse_dmy_date,
    "birth_date": parse_dmy_date,
    "termination_date": parse_dmy_date,
    "salary": parse_decimal_comma,
    "situation_id": parse_smallint,
}
_NORMED = ["marital_status_desc", "position_desc", "department_desc", "shift_desc",
           "citizenship_desc", "contract_type_desc", "race_desc"]
COMPARED = _TEXT_AS_GIVEN + list(_CONVERTED) + _NORMED


def _staged(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "hr_staged_rows")


def snapshot_pairs(staged: DataFrame) -> DataFrame:
    """``snapshot_date, prev_date`` for every snapshot (prev NULL for the first).

    One row per snapshot: the window runs over the date list, not the rows.
    """
    dates = staged.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return dates.select("snapshot_date", F.lag("snapshot_date").over(w).alias("prev_date"))


def _pairs_bounded(staged: DataFrame) -> DataFrame:
    return bounded_broadcast(snapshot_pairs(staged))


def _compared_columns() -> list[Column]:
    cols = [F.col(c).alias(c) for c in _TEXT_AS_GIVEN]
    cols += [parse(F.col(c)).alias(c) for c, parse in _CONVERTED.items()]
    cols += [norm(c).alias(c) for c in _NORMED]
    return cols


def _per_employee(staged: DataFrame) -> DataFrame:
    """Per snapshot and emp_id: row count and a 128-bit hash of the compared values (meaningful when 1 row).

    Hash functions skip NULLs, so each value is hashed with a flag that says
    whether it is one; a NULL that moves to a neighbouring column shows.
    """
    flagged = [x for c in _compared_columns() for x in (c.isNull(), c)]
    return (
        staged.select("snapshot_date", parse_emp_id("emp_id").alias("emp_id"),
                      F.xxhash64(*flagged).alias("h1"), F.xxhash64(F.lit(1), *flagged).alias("h2"))
        .filter(F.col("emp_id").isNotNull())
        .groupBy("snapshot_date", "emp_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("h1").alias("h1"), F.max("h2").alias("h2"))
    )


def snapshot_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per consecutive snapshot pair: employees inserted, deleted, changed, unchanged, in conflict."""
    staged = _staged(spark, base)
    pairs = _pairs_bounded(staged).filter(F.col("prev_date").isNotNull())
    per = _per_employee(staged)
    cur = per.join(pairs, "snapshot_date").select("snapshot_date", "prev_date", "emp_id",
                                                  F.col("n").alias("n_cur"), F.struct("h1", "h2").alias("v_cur"))
    prev = per.join(pairs.withColumnRenamed("snapshot_date", "_next"),
                    per["snapshot_date"] == F.col("prev_date")).select(
        F.col("_next").alias("snapshot_date"), F.col("prev_date"), "emp_id",
        F.col("n").alias("n_prev"), F.struct("h1", "h2").alias("v_prev"))
    both = cur.join(prev, ["snapshot_date", "prev_date", "emp_id"], "full_outer")
    differs = F.col("v_cur") != F.col("v_prev")
    kind = (
        F.when((F.coalesce("n_cur", F.lit(0)) > 1) | (F.coalesce("n_prev", F.lit(0)) > 1), "conflicts")
        .when(F.col("n_prev").isNull(), "inserted")
        .when(F.col("n_cur").isNull(), "deleted")
        .when(differs, "changed")
        .otherwise("unchanged")
    )
    counts = both.groupBy("snapshot_date", "prev_date").agg(
        *[F.count(F.when(kind == k, 1)).alias(k) for k in ("inserted", "deleted", "changed", "unchanged", "conflicts")]
    )
    return pairs.join(counts, ["snapshot_date", "prev_date"], "left").select(
        "prev_date", "snapshot_date",
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
          for k in ("inserted", "deleted", "changed", "unchanged", "conflicts")],
    )


def salary_change_events(spark: SparkSession, base: str) -> DataFrame:
    """Every salary change of every employee between the snapshots that list them once."""
    per = (
        _staged(spark, base)
        .select("snapshot_date", parse_emp_id("emp_id").alias("emp_id"), parse_decimal_comma("salary").alias("salary"))
        .filter(F.col("emp_id").isNotNull())
        .groupBy("emp_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"), F.any_value("salary").alias("salary"))
        .filter(F.col("n") == 1)
    )
    w = Window.partitionBy("emp_id").orderBy("snapshot_date")
    return (
        per.select(
            "emp_id", "snapshot_date", "salary",
            F.lag("snapshot_date").over(w).alias("previous_date"),
            F.lag("salary").over(w).alias("previous_salary"),
        )
        .filter(F.col("previous_date").isNotNull() & ~F.col("salary").eqNullSafe(F.col("previous_salary")))
        .select("emp_id", "snapshot_date", "previous_date", "previous_salary", "salary")
    )


def position_department_moves(spark: SparkSession, base: str, exclude=("accountant i",)) -> DataFrame:
    """When job titles change department between snapshots.

    Titles overridden to a fixed department are left out. Per title and
    snapshot the department set is bounded by the number of departments.
    """
    rows = _staged(spark, base).select(
        "snapshot_date", norm("position_desc").alias("position_key"), norm("department_desc").alias("dept")
    ).filter(F.col("position_key").isNotNull() & ~F.col("position_key").isin(list(exclude)))
    per = rows.groupBy("position_key", "snapshot_date").agg(F.array_sort(F.collect_set("dept")).alias("departments"))
    w = Window.partitionBy("position_key").orderBy("snapshot_date")
    return (
        per.select(
            "position_key", "snapshot_date", "departments",
            F.lag("snapshot_date").over(w).alias("previous_date"),
            F.lag("departments").over(w).alias("previous_departments"),
        )
        .filter(F.col("previous_date").isNotNull() & ~F.col("departments").eqNullSafe(F.col("previous_departments")))
        .select("position_key", "snapshot_date", "previous_date", "previous_departments", "departments")
    )


def dimension_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Members that appear or disappear between consecutive snapshots, all dimensions."""
    staged = _staged(spark, base)
    pairs = _pairs_bounded(staged).filter(F.col("prev_date").isNotNull())
    members = (
        explode_members(staged, {d.name: d.source for d in DIMENSIONS}, keep=("snapshot_date",))
        .select("snapshot_date", "dimension", "member_key")
        .distinct()
    )
    cur = members.join(pairs, "snapshot_date").select("snapshot_date", "dimension", "member_key",
                                                      F.lit(True).alias("_in_cur"))
    prev = members.join(pairs.withColumnRenamed("snapshot_date", "_next"),
                        members["snapshot_date"] == F.col("prev_date")).select(
        F.col("_next").alias("snapshot_date"), "dimension", "member_key", F.lit(True).alias("_in_prev"))
    both = cur.join(prev, ["snapshot_date", "dimension", "member_key"], "full_outer")
    return both.filter(F.col("_in_cur").isNull() | F.col("_in_prev").isNull()).select(
        "snapshot_date", "dimension", "member_key",
        F.when(F.col("_in_prev").isNull(), "inserted").otherwise("deleted").alias("change"),
    )


def headcount_rows(staged: DataFrame) -> DataFrame:
    """Per staged row: snapshot, department key, emp_id and its employment status."""
    term = parse_dmy_date("termination_date")
    status = (
        F.when(term == F.lit(SENTINEL_DATE), "active")
        .when(term.isNotNull(), "leavers")
        .otherwise("unknown")
    )
    return staged.select(
        "snapshot_date",
        member_key("department_desc").alias("department_key"),
        parse_emp_id("emp_id").alias("emp_id"),
        status.alias("status"),
    )


def headcount_by_month(rows: DataFrame) -> DataFrame:
    """Distinct people per snapshot and department by status (active, leavers, unknown).

    Rows are made distinct on (snapshot, department, status, emp_id) first,
    so a department holding a large share of people is spread by emp_id.
    Rows without a usable emp_id are nobody, but their department is listed.
    """
    distinct = rows.select("snapshot_date", "department_key", "status", "emp_id").distinct()
    return distinct.groupBy("snapshot_date", "department_key").agg(
        *[F.count(F.when(F.col("status") == s, F.col("emp_id"))).alias(s) for s in ("active", "leavers", "unknown")]
    ).select("snapshot_date", "department_key",
             *[F.col(s).cast("bigint").alias(s) for s in ("active", "leavers", "unknown")])


def monthly_headcount_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot and department: people still employed, listed as left, and unknown."""
    return headcount_by_month(headcount_rows(_staged(spark, base)))


def monthly_hires_and_exits(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: hires and exits since the previous snapshot, headcount and exit rate."""
    staged = _staged(spark, base)
    pairs = _pairs_bounded(staged)
    rows = staged.select(
        "snapshot_date",
        parse_emp_id("emp_id").alias("emp_id"),
        parse_dmy_date("hire_date").alias("hire"),
        parse_dmy_date("termination_date").alias("term"),
    ).join(pairs, "snapshot_date")

    def window_of(c: str) -> Column:
        return (F.col(c) > F.col("prev_date")) & (F.col(c) <= F.col("snapshot_date"))

    # One row per person and snapshot first; rows without a usable emp_id are nobody, but keep their snapshot.
    flags = {"hires": window_of("hire"), "exits": window_of("term"), "headcount": F.col("term") == F.lit(SENTINEL_DATE)}
    people = rows.groupBy("snapshot_date", "prev_date", "emp_id").agg(
        *[F.max(F.when(flag & F.col("emp_id").isNotNull(), 1).otherwise(0)).alias(name) for name, flag in flags.items()]
    )
    per = people.groupBy("snapshot_date", "prev_date").agg(*[F.sum(name).alias(name) for name in flags])
    prev = per.select(F.col("snapshot_date").alias("prev_date"), F.col("headcount").alias("previous_headcount"))
    return per.filter(F.col("prev_date").isNotNull()).join(prev, "prev_date", "left").select(
        "snapshot_date",
        F.col("prev_date").alias("previous_date"),
        F.col("hires").cast("bigint").alias("hires"),
        F.col("exits").cast("bigint").alias("exits"),
        F.col("headcount").cast("bigint").alias("headcount"),
        F.coalesce("previous_headcount", F.lit(0)).cast("bigint").alias("previous_headcount"),
        F.when(F.col("previous_headcount") > 0, F.col("exits") / F.col("previous_headcount")).cast("double")
        .alias("exit_rate"),
    )


def snapshot_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot and text field: rows, NULLs, blanks, distinct values and widest value."""
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in STAGED_FIELDS])
    cells = _staged(spark, base).select("snapshot_date", F.inline(items))
    return cells.groupBy("snapshot_date", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(is_blank("value"), 1)).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def department_transfers(spark: SparkSession, base: str) -> DataFrame:
    """People who changed department between consecutive snapshots, per pair of departments.

    Employees listed exactly once in both snapshots of a pair, with a known
    department in each, count when the normalised department differs. The
    comparison is an equi-join on (snapshot pair, emp_id), so it spreads by
    employee however large one department is.
    """
    staged = _staged(spark, base)
    pairs = _pairs_bounded(staged).filter(F.col("prev_date").isNotNull())
    per = (
        staged.select("snapshot_date", parse_emp_id("emp_id").alias("emp_id"),
                      member_key("department_desc").alias("dept"))
        .filter(F.col("emp_id").isNotNull())
        .groupBy("snapshot_date", "emp_id")
        .agg(F.count(F.lit(1)).alias("n"), F.any_value("dept").alias("dept"))
        .filter((F.col("n") == 1) & F.col("dept").isNotNull())
    )
    cur = per.join(pairs, "snapshot_date").select("snapshot_date", "prev_date", "emp_id", F.col("dept").alias("to_dept"))
    prev = per.select(F.col("snapshot_date").alias("prev_date"), "emp_id", F.col("dept").alias("from_dept"))
    moves = cur.join(prev, ["prev_date", "emp_id"]).filter(F.col("to_dept") != F.col("from_dept"))
    return moves.groupBy("snapshot_date", "prev_date", "from_dept", "to_dept").agg(
        F.count_distinct("emp_id").alias("employees")
    ).select(
        "snapshot_date",
        F.col("prev_date").alias("previous_date"),
        F.col("from_dept").alias("from_department"),
        F.col("to_dept").alias("to_department"),
        "employees",
    )
