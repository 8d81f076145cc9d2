"""What the archived snapshots say about each person over time.

The warehouse keeps only the latest assignment of an employee. The archive
still has the earlier ones, so it can tell who worked where and when, and
how long new hires tend to stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.convert import SENTINEL_DATE, parse_dmy_date, parse_emp_id, parse_smallint
from starloom.functions.text import member_key
from starloom.operators.sizing import bounded_broadcast, spread_by
from starloom.sources.tables import read_table

ASSIGNMENT = ["position_key", "department_key", "shift_key", "contract_type_key", "situation_id"]


def _listings(staged: DataFrame, values: list) -> DataFrame:
    """``emp_id``, ``snapshot_date``, number of rows ``n`` and ``v`` (the values, meaningful when ``n`` is 1)."""
    people = staged.select("snapshot_date", parse_emp_id("emp_id").alias("emp_id"), F.struct(*values).alias("v"))
    return (
        spread_by(people.filter(F.col("emp_id").isNotNull()), "emp_id", rows=staged.count())
        .groupBy("emp_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"), F.first("v").alias("v"))
    )


def employee_assignment_history(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's assignments with the dates between which they held.

    A period covers successive snapshots with the same position, department,
    shift, contract type and situation. A snapshot that lists the employee
    twice says nothing about them and is passed over; one that does not list
    them ends the period.
    """
    staged = read_table(spark, base, "hr_staged_rows")
    by_date = Window.orderBy("snapshot_date")  # one row per snapshot
    dates = staged.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_date).alias("number"), F.lead("snapshot_date").over(by_date).alias("next_date")
    )
    assignment = [member_key(f"{c}_desc").alias(f"{c}_key") for c in ("position", "department", "shift", "contract_type")]
    listed = _listings(staged, [*assignment, parse_smallint("situation_id").alias("situation_id")])
    listed = listed.join(bounded_broadcast(dates), "snapshot_date")

    # Numbering the snapshots without the passed-over ones gives each of those
    # the place of the snapshot before it, whose end it therefore moves.
    so_far = Window.partitionBy("emp_id").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = listed.withColumn("place", F.col("number") - F.sum((F.col("n") > 1).cast("int")).over(so_far))
    single = F.col("n") == 1
    steps = placed.groupBy("emp_id", "place").agg(
        F.max(F.when(single, F.col("snapshot_date"))).alias("from"),
        F.first(F.when(single, F.col("v")), ignorenulls=True).alias("v"),
        F.max_by("next_date", "number").alias("to"),
    ).filter(F.col("from").isNotNull())

    order = Window.partitionBy("emp_id").orderBy("place")
    same = (F.lag("place").over(order) == F.col("place") - 1) & F.lag("v").over(order).eqNullSafe(F.col("v"))
    runs = steps.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(order))
    periods = runs.groupBy("emp_id", "run").agg(
        F.min("from").alias("valid_from"), F.max_by("to", "place").alias("valid_to"), F.first("v").alias("v")
    )
    return periods.select("emp_id", "valid_from", "valid_to", *[F.col(f"v.{c}").alias(c) for c in ASSIGNMENT])


def tenure_survival_curve(spark: SparkSession, base: str) -> DataFrame:
    """Per department, the estimated chance to stay longer than each tenure at which somebody left.

    The product-limit estimate: people still employed count as at risk until
    their last snapshot, and people hired before the archive begins only from
    its first snapshot on.
    """
    staged = read_table(spark, base, "hr_staged_rows")
    begin = staged.agg(F.min("snapshot_date")).first()[0]
    values = [parse_dmy_date("hire_date").alias("hired"), parse_dmy_date("termination_date").alias("left"), member_key("department_desc").alias("department_key")]
    last = (
        _listings(staged, values).filter("n = 1").groupBy("emp_id")
        .agg(F.max("snapshot_date").alias("seen"), F.max_by("v", "snapshot_date").alias("v")).select("seen", "v.*")
    )
    exited = F.coalesce((F.col("left") != F.lit(SENTINEL_DATE)) & (F.col("left") <= F.col("seen")), F.lit(False))
    people = last.withColumn("exits", exited.cast("long")).select(
        "department_key", "exits",
        F.datediff(F.greatest("hired", F.lit(begin).cast("date")), "hired").alias("first_day"),
        F.datediff(F.when(exited, F.col("left")).otherwise(F.col("seen")), "hired").alias("last_day"),
    ).filter("last_day >= first_day")

    # Who enters and who leaves on each day of tenure: one row per department and day, however many people.
    none = F.lit(0).cast("long")
    changes = F.array(
        F.struct(F.col("first_day").alias("tenure_days"), F.lit(1).cast("long").alias("enter"), none.alias("leave"), none.alias("exits")),
        F.struct(F.col("last_day").alias("tenure_days"), none.alias("enter"), F.lit(1).cast("long").alias("leave"), F.col("exits").alias("exits")),
    )
    days = people.select("department_key", F.inline(changes)).groupBy("department_key", "tenure_days").agg(
        F.sum("enter").alias("enter"), F.sum("leave").alias("leave"), F.sum("exits").alias("exits")
    )
    until = Window.partitionBy("department_key").orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("enter").over(until) - F.sum("leave").over(until) + F.col("leave")
    curve = days.withColumn("at_risk", at_risk).filter("exits > 0")
    return curve.select(
        "department_key", "tenure_days", "at_risk", "exits", F.product(1 - F.col("exits") / F.col("at_risk")).over(until).alias("survival")
    )
