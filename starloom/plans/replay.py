"""Rebuilding the warehouse from nothing out of a whole history of snapshots.

A load depends on the one before it only through its member keys, so the
rows of all snapshots are checked, keyed and compared together, in a fixed
number of passes however many snapshots there are. The snapshots differ by
the column ``attempt``, their number in load order, and the good ones by
``seq``, their number among the loads that publish.

A member keeps its key and spelling as long as every next load lists it. One
that comes back after a gap is new. So keys follow from the distinct members
of each snapshot, at most one smallint key space per dimension and load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.convert import parse_smallint
from starloom.functions.text import member_key, norm, spelling
from starloom.operators.checks import check_cardinality_many, check_foreign_key, check_primary_key
from starloom.operators.columns import override_values
from starloom.operators.keys import assign_surrogate_keys
from starloom.plans.dimensions import shift_times
from starloom.plans.fact import load_actions, rows_with_keys
from starloom.plans.load import classified_feed, load_measures
from starloom.plans.model import (
    DEPARTMENT_OVERRIDES,
    DIMENSION_NAMES,
    DIMENSIONS,
    FACT_SCHEMA,
    GENERATED,
    KEY_MAX,
    MARK_SCHEMA,
    MAX_REJECTS_PER_FILE,
    MEMBER_SCHEMA,
    STAGED_FIELDS,
)
from starloom.plans.staging import has_fault, typed
from starloom.plans.state import FACT_TABLE, MARKS_TABLE, MEMBERS_TABLE, REJECTS_TABLE
from starloom.sources.feed import accepted_rows, rejected_lines
from starloom.sources.store import LoadInfo, LoadStore, shared_folder

#: Loads whose tables are written at the same time.
LOADS_AT_ONCE = 4


@dataclass
class Attempt:
    """What came of loading one snapshot; ``fact_rows`` is the size of the published fact afterwards."""

    snapshot_date: dt.date
    source: str
    status: str = "failed"
    fact_rows: int = 0
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def _number(value: str, values: Sequence, before: int = 0) -> Column:
    """The place of column ``value`` in ``values``, counted from ``before`` + 1."""
    return (F.array_position(F.lit(list(values)), F.col(value)) + before).cast("int")


def _held_members(rows: DataFrame) -> DataFrame:
    """Distinct members of each attempt, per ``text`` that names them; titles with their department, situations by id.

    Texts are made distinct as they are, so keys and spellings are only derived for the few that remain.
    """
    details = {"position": F.col("department_desc"), "situation": F.col("situation_desc")}
    items = [
        F.struct(
            F.lit(d.name).alias("dimension"),
            F.col("situation_id" if d.name == "situation" else d.source).alias("text"),
            details.get(d.name, F.lit(None).cast("string")).alias("detail"),
        )
        for d in DIMENSIONS
    ]
    texts = rows.select("attempt", F.inline(F.array(*items))).distinct()
    situation = F.col("dimension") == "situation"
    return texts.select(
        "attempt", "dimension", "text",
        F.when(situation, parse_smallint("text").cast("string")).otherwise(member_key("text")).alias("member_key"),
        spelling(F.when(situation, F.col("detail")).otherwise(F.col("text"))).alias("spelling"),
        F.when(F.col("dimension") == "position", member_key("detail")).alias("department_key"),
    ).filter(F.col("member_key").isNotNull())


def _broken_rules(rows: DataFrame, held: DataFrame, rejects: DataFrame) -> DataFrame:
    """``attempt`` of every snapshot that breaks a rule which no earlier load has a part in."""
    title = F.col("member_key")
    department = override_values(F.col("department_key"), title, {key: key for key in DEPARTMENT_OVERRIDES})
    values = held.filter(F.col("dimension").isin("position", "situation")).select(
        "attempt", F.col("dimension").alias("check"), title.alias("key"),
        F.when(F.col("dimension") == "position", department).otherwise(norm("spelling")).alias("value"),
    )
    too_many = held.groupBy("attempt", "dimension").agg(F.count_distinct("member_key").alias("n")).filter(F.col("n") > KEY_MAX)
    over_budget = rejects.groupBy("attempt", "source_file").count().filter(F.col("count") > MAX_REJECTS_PER_FILE)
    broken = [
        rows.groupBy("attempt").agg(F.max(has_fault()).alias("faulty")).filter("faulty"),
        check_primary_key(rows, ["emp_id_value"], group_by=["attempt"]),
        check_cardinality_many(values, group_by=["attempt"]),
        too_many,
        over_budget,
    ]
    out = broken[0].select("attempt")
    for more in broken[1:]:
        out = out.unionByName(more.select("attempt"))
    return out.distinct()


def _issue_keys(held: DataFrame, published: Sequence[int]) -> DataFrame:
    """The members of each load with their keys, if the attempts ``published`` publish and no others do."""
    situation = F.col("dimension") == "situation"
    # A situation keeps its spelling as long as its label stays the same.
    listed = (
        held.withColumn("seq", _number("attempt", published)).filter(F.col("seq") > 0)
        .groupBy("seq", "dimension", "member_key", F.when(situation, norm("spelling")).alias("label"))
        .agg(F.min("spelling").alias("spelling"), F.max("department_key").alias("department_key"))
    )
    life = Window.partitionBy("dimension", "member_key", "label").orderBy("seq")
    is_new = ~F.lag("seq").over(life).eqNullSafe(F.col("seq") - 1)
    listed = listed.withColumn("_start", F.when(is_new, F.struct("seq", F.col("spelling").alias("desc")))).withColumn(
        "_start", F.last("_start", ignorenulls=True).over(life)
    ).select("*", F.col("_start.seq").alias("since"), F.col("_start.desc").alias("member_desc"))

    new = listed.filter((F.col("seq") == F.col("since")) & ~situation).select("dimension", "member_key", "since")
    marks = held.sparkSession.createDataFrame([(d, 0) for d in DIMENSION_NAMES], "dimension string, high_water smallint")
    issued = assign_surrogate_keys(new, ["since", "member_key"], marks, "member_id", partition_by=["dimension"])
    keyed = listed.join(issued.drop("member_id"), ["dimension", "member_key", "since"], "left").withColumn(
        "key", F.when(situation, F.col("member_key").cast("long")).otherwise(F.col("member_id_long"))
    )

    departments = keyed.filter(F.col("dimension") == "department").select(
        "seq", F.col("member_key").alias("department_key"), F.col("key").alias("_department")
    )
    start, end = shift_times(F.col("member_key"))
    shift = F.col("dimension") == "shift"
    return keyed.join(departments, ["seq", "department_key"], "left").select(
        "seq", "dimension", "member_key", "key",
        F.col("key").try_cast("smallint").alias("member_id"),
        "member_desc",
        override_values(F.col("_department"), F.col("member_key"), DEPARTMENT_OVERRIDES).try_cast("smallint").alias("parent_id"),
        F.when(shift, start).alias("start_time"),
        F.when(shift, end).alias("end_time"),
    )


def _first_broken_load(members: DataFrame) -> int | None:
    """The first load whose new keys exceed the key range or repeat, or whose titles point at a department it lacks."""
    ids = members.select("seq", "dimension", "member_id", F.struct("seq", "member_id").alias("id"), F.struct("seq", "parent_id").alias("parent"))
    titles = ids.filter((F.col("dimension") == "position") & F.col("parent.parent_id").isNotNull())
    orphans = check_foreign_key(titles, "parent", ids.filter(F.col("dimension") == "department"), "id")
    broken = (
        members.filter(F.col("key") > KEY_MAX).select("seq")
        .unionByName(check_primary_key(members, ["member_id"], group_by=["seq", "dimension"]).select("seq"))
        .unionByName(orphans.select(F.col("key_value.seq").alias("seq")))
    )
    return broken.agg(F.min("seq")).first()[0]


def _marks(members: DataFrame, loads: int) -> DataFrame:
    """High-water marks after each load: the largest key that any load so far held."""
    spark = members.sparkSession
    every = spark.range(1, loads + 1).select(F.col("id").cast("int").alias("seq"), F.explode(F.lit(DIMENSION_NAMES)).alias("dimension"))
    largest = members.groupBy("seq", "dimension").agg(F.max("member_id").alias("largest"))
    so_far = Window.partitionBy("dimension").orderBy("seq")
    return every.join(largest, ["seq", "dimension"], "left").select(
        "seq", "dimension",
        F.coalesce(F.max("largest").over(so_far), F.lit(0)).cast("smallint").alias("high_water"),
        F.localtimestamp().alias("saved_at"),
    )


def replay(
    spark: SparkSession, store: LoadStore, staged: DataFrame, staged_dates: Sequence[dt.date], feed: DataFrame, feed_dates: Sequence[dt.date]
) -> list[Attempt]:
    """Load every archived snapshot and then every delivered one into an empty warehouse, each good one as its own load."""
    attempts = [Attempt(d, "staged") for d in staged_dates] + [Attempt(d, "feed") for d in feed_dates]
    if not attempts:
        return []
    lines = classified_feed(feed).withColumn("attempt", _number("snapshot_date", feed_dates, len(staged_dates)))
    columns = ["attempt", "source_file", *STAGED_FIELDS]
    archived = staged.withColumn("attempt", _number("snapshot_date", staged_dates)).select(*columns)
    texts = archived.unionByName(accepted_rows(lines, STAGED_FIELDS, keep=("attempt", "source_file")))
    rows = typed(texts)
    rejects = lines.filter(F.col("kind") == "reject").persist(StorageLevel.MEMORY_AND_DISK)

    held = _held_members(texts).checkpoint()
    filled = {r.attempt for r in held.select("attempt").distinct().collect()}
    broken = {r.attempt for r in _broken_rules(rows, held, rejects).collect()}
    published = sorted(filled - broken)
    # Leaving out one load changes the keys of later ones, so they are issued anew.
    while True:
        members = _issue_keys(held, published).checkpoint()
        wrong = _first_broken_load(members)
        if wrong is None:
            break
        del published[wrong - 1]

    folder = shared_folder(spark, "replayed-facts")
    if published:
        good = rows.withColumn("seq", _number("attempt", published)).filter(F.col("seq") > 0)
        named = held.withColumn("seq", _number("attempt", published)).select("seq", "dimension", "text", "member_key").distinct()
        keys = named.join(members, ["seq", "dimension", "member_key"]).select("seq", "dimension", "text", "member_id").checkpoint()
        key_rows = {r.dimension: r["count"] for r in keys.groupBy("dimension").count().collect()}
        facts = rows_with_keys(good.drop("position_id"), keys, {d.name: d.source for d in GENERATED}, key_rows, by=["seq"])
        facts.write.partitionBy("seq").parquet(folder)
        counts = {r.seq: r for r in load_actions(spark.read.schema(facts.schema).parquet(folder), "seq").collect()}
    marks = _marks(members, len(published)).persist()

    def own_rejects(n: int) -> DataFrame:
        return rejected_lines(rejects.filter(F.col("attempt") == n), MAX_REJECTS_PER_FILE)

    def write(load: tuple[int, LoadInfo]) -> dict[str, dict]:
        seq, info = load
        tables = {
            MEMBERS_TABLE: members.filter(F.col("seq") == seq).select(*MEMBER_SCHEMA.names),
            MARKS_TABLE: marks.filter(F.col("seq") == seq).select(*MARK_SCHEMA.names),
            FACT_TABLE: spark.read.schema(FACT_SCHEMA).parquet(f"{folder}/seq={seq}"),
        }
        if info.source == "feed":
            tables[REJECTS_TABLE] = own_rejects(published[seq - 1])
        return store.write(info, tables, load_measures())

    loads, fact_rows = [], 0
    for n, attempt in enumerate(attempts, start=1):
        if n in published:
            c = counts[len(loads) + 1]
            last_id = loads[-1].load_id if loads else None
            loads.append(store.new_load(store.next_id(), attempt.snapshot_date, attempt.source, last_id))
            attempt.status, attempt.updated = "published", c.updated
            attempt.inserted, attempt.deleted = c.rows - c.matched, fact_rows - c.matched
            fact_rows = c.rows
        elif attempt.source == "feed":
            store.keep_rejects(own_rejects(n), attempt.snapshot_date.isoformat())
        attempt.fact_rows = fact_rows
    # Tables are written side by side, but loads become visible in their order.
    with ThreadPoolExecutor(max_workers=LOADS_AT_ONCE) as pool:
        for info, measured in zip(loads, pool.map(write, enumerate(loads, start=1))):
            store.mark(info, measured)
    marks.unpersist()
    rejects.unpersist()
    return attempts
