"""Headcounts to come, projected from the joins, moves and exits in the archived snapshots.

A month leads from one snapshot to the next. People move between
departments, leave and join at the average rates of all months so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.convert import SENTINEL_DATE, parse_dmy_date, parse_emp_id
from starloom.functions.text import member_key
from starloom.operators.sizing import bounded_broadcast
from starloom.sources.store import shared_folder
from starloom.sources.tables import read_table

MONTHS_AHEAD = 12


def _event(name: str, source, target, people=1):
    none = F.lit(None).cast("long")
    return F.struct(
        F.lit(name).alias("event"),
        (none if source is None else F.col(source)).alias("source"),
        (none if target is None else target).alias("target"),
        F.lit(people).cast("long").alias("people"),
    )


def staff_events(staged: DataFrame, dates: DataFrame) -> DataFrame:
    """People per ``event``, ``source`` and ``target`` department (as hashes of their keys).

    'moved' counts staff at the start of a month by where they are at its end
    (no target: they left), 'joined' the staff at an end who weren't staff at
    the start, and 'staffed' the staff of the newest snapshot, with 0 for
    departments that had staff only earlier. Whoever a snapshot lists several
    times takes no part in the months on either side of it.
    """
    left = parse_dmy_date("termination_date")
    employed = left.isNull() | (left == F.lit(SENTINEL_DATE)) | (left > F.col("snapshot_date"))
    # Fixed-width values only, so that Spark can aggregate them without sorting the archive.
    listed = (
        staged.select("snapshot_date", parse_emp_id("emp_id").alias("emp_id"),
                      F.when(employed, F.xxhash64(member_key("department_desc"))).alias("department"))
        .filter(F.col("emp_id").isNotNull())
        .groupBy("emp_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("n"), F.max("department").alias("department"))
        .join(dates, "snapshot_date")
    )
    w = Window.partitionBy("emp_id").orderBy("number")
    here = F.struct("n", "department")
    months = listed.select(
        "*",
        F.when(F.lag("number").over(w) == F.col("number") - 1, F.lag(here).over(w)).alias("before"),
        F.when(F.lead("number").over(w) == F.col("number") + 1, F.lead(here).over(w)).alias("after"),
    ).filter((F.col("n") == 1) & F.col("department").isNotNull())

    newest = F.col("next_date").isNull()
    once_after = F.coalesce(F.col("after.n") == 1, F.lit(True))
    new_here = F.coalesce((F.col("before.n") == 1) & F.col("before.department").isNull(), F.lit(True))
    events = F.array_compact(F.array(
        F.when(~newest & once_after, _event("moved", "department", F.col("after.department"))),
        F.when((F.col("number") > 1) & new_here, _event("joined", None, F.col("department"))),
        F.when(newest, _event("staffed", None, F.col("department"))).otherwise(_event("staffed", None, F.col("department"), 0)),
    ))
    return months.select(F.inline(events)).groupBy("event", "source", "target").agg(F.sum("people").alias("people"))


def headcount_projection(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Headcount and exits of each department in each of the next twelve months.

    Each month is written below ``root`` (else a fresh shared folder) and read
    by the next one: a row per department, however many people there are.
    A department without any staff at the start of a past month loses nobody.
    """
    folder = root or shared_folder(spark, "projection")
    staged = read_table(spark, base, "hr_staged_rows")
    by_date = Window.orderBy("snapshot_date")  # one row per snapshot
    dates = staged.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_date).alias("number"), F.lead("snapshot_date").over(by_date).alias("next_date")
    )
    months = max(dates.count() - 1, 1)
    staff_events(staged, bounded_broadcast(dates)).write.parquet(f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")

    moved = events.filter("event = 'moved'")
    starts = moved.groupBy("source").agg(
        F.sum("people").alias("starts"), F.sum(F.when(F.col("target").isNull(), F.col("people")).otherwise(0)).alias("left")
    )
    joined = events.filter("event = 'joined'").select(F.col("target").alias("department"), (F.col("people") / months).alias("joins"))
    departments = (
        events.filter("event = 'staffed'").select(F.col("target").alias("department"), F.col("people").cast("double").alias("headcount"))
        .join(joined, "department", "left")
        .join(starts.withColumnRenamed("source", "department"), "department", "left")
    )
    zero = F.lit(0.0)
    departments.select(
        "department", "headcount", zero.alias("exits"),
        F.coalesce("joins", zero).alias("joins"), F.coalesce(F.col("left") / F.col("starts"), zero).alias("exit_rate"),
    ).write.parquet(f"{folder}/months/month_ahead=0")
    stay = departments.filter("starts is null").select(F.col("department").alias("source"), F.col("department").alias("target"), F.lit(1.0).alias("rate"))
    known = moved.filter("target is not null").join(starts, "source").select("source", "target", (F.col("people") / F.col("starts")).alias("rate"))
    known.unionByName(stay).write.parquet(f"{folder}/rates")
    rates = spark.read.parquet(f"{folder}/rates")

    for month in range(1, MONTHS_AHEAD + 1):
        now = spark.read.parquet(f"{folder}/months/month_ahead={month - 1}")
        kept = (
            now.select(F.col("department").alias("source"), "headcount").join(rates, "source")
            .groupBy(F.col("target").alias("department")).agg(F.sum(F.col("headcount") * F.col("rate")).alias("kept"))
        )
        now.join(kept, "department", "left").select(
            "department", (F.col("joins") + F.coalesce("kept", zero)).alias("headcount"),
            (F.col("headcount") * F.col("exit_rate")).alias("exits"), "joins", "exit_rate",
        ).write.parquet(f"{folder}/months/month_ahead={month}")

    names = staged.select(member_key("department_desc").alias("department_key")).distinct()
    names = names.withColumn("department", F.xxhash64("department_key"))
    projected = spark.read.parquet(f"{folder}/months").filter("month_ahead > 0")
    return projected.join(names, "department").select("month_ahead", "department_key", "headcount", "exits")
