"""Synchronising all eight dimensions with one snapshot, in long form.

Members are matched on ``norm`` of their description. Survivors keep their
key and published spelling, new members get ``mark + rank`` in ascending
key order, members the snapshot lacks are deleted. Every dimension goes
through the same aggregation, lookup join and per-dimension window.

Positions take their department from the freshly synced departments (with
the override of ``DEPARTMENT_OVERRIDES``) and shifts their times from the
label; both update kept members in place. Situations are keyed on the id
the file carries, so the fact's situation ids always resolve.

A dimension whose sync fails (a key past the smallint range, a title in two
departments, a situation id with two labels) yields no members; the load
that needs it fails its checks and publishes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import member_key, norm, spelling
from starloom.operators.columns import map_attributes, override_values
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.members import distinct_members, published_member_keys
from starloom.operators.sizing import bounded_broadcast
from starloom.plans.model import (
    DEPARTMENT_OVERRIDES,
    DIMENSION_NAMES,
    GENERATED,
    KEY_MAX,
    MARK_SCHEMA,
    MEMBER_SCHEMA,
    SHIFT_TIMES,
)
from starloom.plans.state import WarehouseState



@dataclass
class DimensionSync:
    """Outcome of syncing every dimension with one snapshot.

    ``members``: new members of every dimension that synced, long form.
    ``failures``: (dimension, reason, key, occurrences) per failing key.
    ``marks``: high-water marks to save. ``stats``: per dimension old and
    new mark, members issued and largest key.
    """

    members: DataFrame
    failures: DataFrame
    marks: DataFrame
    stats: DataFrame
    member_rows: dict[str, int]
    failed: tuple[str, ...] = ()

    def dimension(self, name: str) -> DataFrame:
        return self.members.filter(F.col("dimension") == name)


def shift_times(key):
    start, end = map_attributes(key, SHIFT_TIMES, 2)
    return start, end


def _marks_frame(spark: SparkSession, marks: dict[str, int], saved_at=None) -> DataFrame:
    rows = [(d, marks.get(d, 0), saved_at) for d in DIMENSION_NAMES]
    return spark.createDataFrame(rows, MARK_SCHEMA)


def _position_departments(staged: DataFrame, departments: DataFrame, dept_rows: int, overrides: Mapping[str, int | str]) -> DataFrame:
    """Each title's department key, for titles whose rows give exactly one department.

    An override is a fixed key, or the normalised name of a department whose key is looked up.

    Rows are reduced to distinct (title, department) pairs before the
    department lookup, so a hot department costs one partial aggregate.
    """
    named = {title: to for title, to in overrides.items() if isinstance(to, str)}
    fixed = {title: to for title, to in overrides.items() if title not in named}
    title = member_key("position_desc")
    pairs = (
        staged.select(title.alias("member_key"), override_values(member_key("department_desc"), title, named).alias("dept_key"))
        .filter(F.col("member_key").isNotNull())
        .distinct()
    )
    dept_ids = departments.select(F.col("member_key").alias("dept_key"), F.col("member_id").alias("dept_id"))
    dept = override_values(F.col("dept_id"), F.col("member_key"), fixed).cast("smallint")
    resolved = pairs.join(bounded_broadcast(dept_ids, rows=dept_rows), "dept_key", "left").select(
        "member_key", dept.alias("dept_id")
    )
    per_title = resolved.groupBy("member_key").agg(
        (F.count_distinct("dept_id") + F.max(F.col("dept_id").isNull().cast("int"))).alias("values"),
        F.max("dept_id").alias("parent_id"),
    )
    return per_title.filter((F.col("values") == 1) & F.col("parent_id").isNotNull()).select("member_key", "parent_id")


def _title_failures(staged: DataFrame, overrides: Mapping[str, int | str]) -> DataFrame:
    """Titles whose rows do not give exactly one known department.

    Decided on department keys before any key is issued: synced departments
    map keys to ids one to one, and an overridden title's known departments
    all become the one override value.
    """
    title = member_key("position_desc")
    dept = override_values(member_key("department_desc"), title, {t: t for t in overrides})
    pairs = staged.select(title.alias("key"), dept.alias("dept")).filter(F.col("key").isNotNull()).distinct()
    per_title = pairs.groupBy("key").agg(
        (F.count_distinct("dept") + F.max(F.col("dept").isNull().cast("int"))).alias("values"),
        F.max("dept").alias("any_dept"),
    )
    return per_title.filter((F.col("values") != 1) | F.col("any_dept").isNull()).select(
        F.lit("position").alias("dimension"),
        F.lit("position_department").alias("reason"),
        "key",
        F.col("values").cast("bigint").alias("occurrences"),
    )


def _sync_situation(staged: DataFrame, current: DataFrame, old_mark: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Situation members keyed on the file's id; the id's rows must share one label."""
    rows = staged.select(
        F.col("situation_id_value").alias("member_id"),
        norm("situation_desc").alias("desc_key"),
        spelling("situation_desc").alias("spelling"),
    ).filter(F.col("member_id").isNotNull())
    per_id = rows.groupBy("member_id").agg(
        (F.count_distinct("desc_key") + F.max(F.col("desc_key").isNull().cast("int"))).alias("labels"),
        F.min("spelling").alias("spelling"),
        F.max("desc_key").alias("desc_key"),
    )
    failures = per_id.filter(F.col("labels") > 1).select(
        F.lit("situation").alias("dimension"),
        F.lit("situation_desc").alias("reason"),
        F.col("member_id").cast("string").alias("key"),
        F.col("labels").cast("bigint").alias("occurrences"),
    )
    cur = current.select("member_id", F.col("member_desc").alias("current_desc"))
    members = per_id.filter(F.col("labels") <= 1).join(F.broadcast(cur), "member_id", "left").select(
        F.lit("situation").alias("dimension"),
        F.col("member_id").cast("smallint").alias("member_id"),
        F.when(norm("current_desc").eqNullSafe(F.col("desc_key")) & F.col("current_desc").isNotNull(), F.col("current_desc"))
        .otherwise(F.col("spelling"))
        .alias("member_desc"),
        F.lit(None).cast("smallint").alias("parent_id"),
        F.lit(None).cast("string").alias("start_time"),
        F.lit(None).cast("string").alias("end_time"),
        F.col("current_desc").isNull().alias("_new"),
    )
    return members, failures, per_id


def sync_dimensions(
    spark: SparkSession, state: WarehouseState, staged: DataFrame, overrides: Mapping[str, int | str] = DEPARTMENT_OVERRIDES
) -> DimensionSync:
    """Sync every dimension of ``state`` with the typed snapshot ``staged``.

    Runs one small job to count incoming and new members per dimension (so
    key ranges are checked before any key is issued) and to find titles and
    situation ids that break their rule, and one that checkpoints the new members (at most one smallint key space per
    dimension) into the shared checkpoint folder; every lookup and check
    then reads that short-lineage copy.
    """
    columns = {d.name: d.source for d in GENERATED}
    incoming = distinct_members(staged, columns).select("dimension", "member_key", "spelling")
    published = published_member_keys(state.members.filter(F.col("dimension").isin(list(columns))))
    published = bounded_broadcast(published, rows=state.member_count())
    matched = incoming.join(published, ["dimension", "member_key"], "left").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    old_marks = state.mark_values()
    situation, situation_failures, per_id = _sync_situation(staged, state.dimension("situation"), old_marks.get("situation", 0))
    title_failures = _title_failures(staged, overrides)

    # One job: incoming and new members per dimension, plus whether any title
    # or situation id breaks its rule.
    flags = title_failures.select("dimension").limit(1).unionByName(situation_failures.select("dimension").limit(1))
    summary = (
        matched.groupBy("dimension")
        .agg(F.count(F.lit(1)).alias("incoming"), F.count(F.when(F.col("member_id").isNull(), 1)).alias("new"))
        .withColumn("failed", F.lit(False))
        .unionByName(flags.select(
            "dimension", F.lit(0).cast("long").alias("incoming"), F.lit(0).cast("long").alias("new"),
            F.lit(True).alias("failed"),
        ))
        .collect()
    )
    counts = {r.dimension: (int(r.incoming), int(r.new)) for r in summary if not r.failed}
    flagged = {r.dimension for r in summary if r.failed}

    too_many = [d for d, (_, new) in counts.items() if old_marks.get(d, 0) + new > KEY_MAX]
    if "department" in too_many:
        flagged.add("position")  # titles cannot resolve departments that got no key
    kept = matched.filter(F.col("member_id").isNotNull()).select("dimension", "member_key", "member_id", "member_desc")
    new = matched.filter(F.col("member_id").isNull() & ~F.col("dimension").isin(too_many)).select(
        "dimension", "member_key", F.col("spelling").alias("member_desc")
    )
    keyed = assign_surrogate_keys(
        new, ["member_key"], _marks_frame(spark, old_marks), "member_id", partition_by=["dimension"]
    ).select("dimension", "member_key", "member_id", "member_desc")
    generated = kept.unionByName(keyed)

    departments = generated.filter(F.col("dimension") == "department")
    titles = _position_departments(staged, departments, counts.get("department", (0, 0))[0], overrides)
    start, end = shift_times(F.col("member_key"))
    with_attrs = (
        generated.join(titles.withColumn("dimension", F.lit("position")), ["dimension", "member_key"], "left")
        .select(
            "dimension",
            F.col("member_id").cast("smallint").alias("member_id"),
            "member_desc",
            F.col("parent_id").cast("smallint").alias("parent_id"),
            F.when(F.col("dimension") == "shift", start).alias("start_time"),
            F.when(F.col("dimension") == "shift", end).alias("end_time"),
        )
    )

    range_failures = spark.createDataFrame(
        [(d, "key_range", None, counts[d][1]) for d in too_many],
        "dimension string, reason string, key string, occurrences bigint",
    )
    failures = range_failures.unionByName(title_failures).unionByName(situation_failures)
    failed = tuple(too_many) + tuple(sorted(flagged - set(too_many)))
    members = (
        with_attrs.unionByName(situation.drop("_new"))
        .filter(~F.col("dimension").isin(list(failed)))
        .select(*[f.name for f in MEMBER_SCHEMA.fields])
        .checkpoint()
    )

    # Marks and statistics: generated dimensions add their new members,
    # situation keeps the larger of its mark and its largest id.
    new_counts = spark.createDataFrame(
        [(d, counts.get(d, (0, 0))[1]) for d in DIMENSION_NAMES if d != "situation"],
        "dimension string, new_members bigint",
    )
    sit_stats = per_id.filter(F.col("labels") <= 1).join(
        F.broadcast(state.dimension("situation").select("member_id", F.lit(1).alias("_old"))), "member_id", "left"
    ).agg(
        F.lit("situation").alias("dimension"),
        F.count(F.when(F.col("_old").isNull(), 1)).alias("new_members"),
    )
    largest = members.groupBy("dimension").agg(F.max("member_id").alias("largest_key"))
    old = _marks_frame(spark, old_marks).select("dimension", F.col("high_water").alias("old_mark"))
    stats = (
        old.join(new_counts.unionByName(sit_stats), "dimension", "left")
        .join(largest, "dimension", "left")
        .withColumn("_failed", F.col("dimension").isin(list(failed)))
        .select(
            "dimension",
            F.col("old_mark").cast("smallint").alias("old_mark"),
            F.when(F.col("_failed"), F.lit(0)).otherwise(F.coalesce("new_members", F.lit(0))).cast("bigint").alias("new_members"),
            F.when(F.col("_failed"), F.col("old_mark"))
            .when(F.col("dimension") == "situation", F.greatest("old_mark", F.coalesce("largest_key", F.lit(0))))
            .otherwise(F.col("old_mark") + F.coalesce("new_members", F.lit(0)))
            .cast("smallint")
            .alias("new_mark"),
            F.col("largest_key").cast("smallint").alias("largest_key"),
        )
    )
    marks = stats.select(
        "dimension", F.col("new_mark").alias("high_water"), F.lit(None).cast("timestamp_ntz").alias("saved_at")
    )
    matched.unpersist()
    member_rows = {d: c[0] for d, c in counts.items()}
    return DimensionSync(members, failures, marks, stats, member_rows, failed)


def overrides_by_name(state: WarehouseState, overrides: Mapping[str, int | str] = DEPARTMENT_OVERRIDES) -> dict[str, int | str]:
    """``overrides`` with each key that ``state`` knows replaced by its department's name, so that they outlive the key."""
    ids = [to for to in overrides.values() if not isinstance(to, str)]
    known = state.dimension("department").filter(F.col("member_id").isin(ids)).select("member_id", member_key("member_desc").alias("key"))
    names = {r.member_id: r.key for r in known.collect()}
    return {title: names.get(to) or to for title, to in overrides.items()}
