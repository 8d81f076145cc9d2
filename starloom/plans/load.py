"""Loading one snapshot into the warehouse, and sequences of loads.

A load computes every new table first, checks them all (one job over the
union of every check), and only then publishes them as a new load folder.
A failing load publishes nothing, so the previous load stays current.

Per load the work is: one scan-and-aggregate job that counts incoming and
new members per dimension, one job for the checks, and one write per table.
The snapshot itself is read by narrow scans with column pruning; only
distinct members, emp_ids and check results are shuffled, and dimension
lookups are broadcasts of size-checked member lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import check_foreign_key, check_primary_key, check_references
from starloom.plans.dimensions import DimensionSync, sync_dimensions
from starloom.plans.fact import employee_actions, fact_source_rows, fact_view
from starloom.plans.model import (
    DEPARTMENT_OVERRIDES,
    DIMENSION_NAMES,
    DIMENSIONS,
    FIELD_COUNT,
    HEADER_NAMES,
    MAX_FIELD_WIDTH,
    MAX_REJECTS_PER_FILE,
    STAGED_FIELDS,
)
from starloom.plans.staging import merge_cardinality, row_violations, typed
from starloom.plans.state import (
    FACT_TABLE,
    MARKS_TABLE,
    MEMBERS_TABLE,
    REJECTS_TABLE,
    WarehouseState,
    state_from_load,
)
from starloom.sources.feed import accepted_rows, classify_lines, file_summary, rejected_lines
from starloom.sources.store import LoadInfo, LoadStore
from starloom.sources.tables import as_date, snapshot_rows

VIOLATION_COLUMNS = ["check", "subject", "key", "occurrences"]
CARDINALITY_SUBJECTS = {"emp_id": "employee", "position_department": "position", "situation_desc": "situation"}
HEADER = "\t".join(HEADER_NAMES)


@dataclass
class SnapshotInput:
    """One snapshot as staged text rows, with its feed rejects if it came as lines.

    An empty snapshot fails its load unless ``allow_empty`` says that it is meant.
    ``overrides`` sends titles to a fixed department, by key or by name.
    """

    staged: DataFrame
    snapshot_date: dt.date
    source: str
    rejects: DataFrame | None = None
    files: DataFrame | None = None
    source_path: str | None = None
    allow_empty: bool = False
    overrides: Mapping[str, int | str] = field(default_factory=lambda: DEPARTMENT_OVERRIDES)


def staged_input(staged_rows: DataFrame, snapshot_date, allow_empty: bool = False) -> SnapshotInput:
    """An archived snapshot: every staged row of that date, repeats included."""
    d = as_date(snapshot_date)
    rows = snapshot_rows(staged_rows, d).select("source_file", *STAGED_FIELDS)
    return SnapshotInput(rows, d, "staged", source_path=f"staged/{d.isoformat()}/", allow_empty=allow_empty)


def classified_feed(feed_lines: DataFrame) -> DataFrame:
    return classify_lines(feed_lines, FIELD_COUNT, MAX_FIELD_WIDTH)


def feed_input(feed_lines: DataFrame, snapshot_date) -> SnapshotInput:
    """A delivered snapshot: accepted lines of all its files; rejects count as absent."""
    d = as_date(snapshot_date)
    lines = classified_feed(feed_lines.filter(F.col("snapshot_date") == F.lit(d)))
    return SnapshotInput(
        accepted_rows(lines, STAGED_FIELDS, keep=("source_file",)),
        d,
        "feed",
        rejects=rejected_lines(lines, MAX_REJECTS_PER_FILE),
        files=file_summary(lines, HEADER, MAX_REJECTS_PER_FILE),
        source_path=f"feed/{d.isoformat()}/",
    )


def _violation(df: DataFrame, check: str, subject, key, occurrences) -> DataFrame:
    def c(v):
        return v if not isinstance(v, str) else F.col(v)
    return df.select(
        F.lit(check).alias("check"),
        c(subject).cast("string").alias("subject"),
        c(key).cast("string").alias("key"),
        c(occurrences).cast("bigint").alias("occurrences"),
    )


class SnapshotLoad:
    """Everything one load computes, as lazy frames over the snapshot and state.

    Constructing it runs the single member-counting job of the dimension
    sync; the frames below run when asked for.
    """

    def __init__(self, spark: SparkSession, state: WarehouseState, snap: SnapshotInput):
        self.spark = spark
        self.state = state
        self.snap = snap
        self.typed = typed(snap.staged).persist(StorageLevel.MEMORY_AND_DISK)
        self.sync: DimensionSync = sync_dimensions(spark, state, self.typed, snap.overrides)
        self.fact_source = fact_source_rows(self.typed, self.sync).persist(StorageLevel.MEMORY_AND_DISK)

    # -- checks ------------------------------------------------------------
    def foreign_key_violations(self) -> DataFrame:
        """Fact keys and position departments without a member in the new state.

        The eight fact relationships share one unpivot-aggregate-anti-join
        over the fact source; the position edge is checked on the members.
        """
        members = self.sync.members
        parents = members.select(F.col("dimension").alias("group"), F.col("member_id").alias("key"))
        facts = check_references(
            self.fact_source, {f"fact.{d.fact_key}": (d.fact_key, d.name) for d in DIMENSIONS}, parents
        )
        positions = members.filter(F.col("dimension") == "position")
        departments = members.filter(F.col("dimension") == "department").select("member_id")
        edge = check_foreign_key(positions, "parent_id", departments, "member_id").select(
            F.lit("position.department_id").alias("relationship"), "key_value", "child_rows"
        )
        return facts.unionByName(edge).select(
            "relationship", F.col("key_value").cast("smallint").alias("key_value"), "child_rows"
        )

    def dimension_key_violations(self) -> DataFrame:
        return check_primary_key(self.sync.members, ["member_id"], group_by=["dimension"])

    def violations(self) -> DataFrame:
        """Every check a load makes, as ``check, subject, key, occurrences``.

        One row per distinct check, subject and key; empty means the load
        may publish.
        """
        t = self.typed
        mc = merge_cardinality(t)
        subject = F.col("check")
        for name, table in CARDINALITY_SUBJECTS.items():
            subject = F.when(F.col("check") == name, F.lit(table)).otherwise(subject)
        parts = [
            row_violations(t).select(*VIOLATION_COLUMNS),
            _violation(mc, "check_merge_cardinality", subject, "key", "occurrences"),
            _violation(self.dimension_key_violations(), "check_dimension_keys", "dimension", "member_id", "occurrences"),
            _violation(self.foreign_key_violations(), "check_foreign_keys", "relationship", "key_value", "child_rows"),
            _violation(
                self.sync.failures.filter(F.col("reason") == "key_range"), "key_range", "dimension", "key", "occurrences"
            ),
            _violation(
                self.snap.staged.agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") == 0) & F.lit(not self.snap.allow_empty)),
                "empty_snapshot",
                F.lit(self.snap.source_path or self.snap.source),
                F.lit(None),
                "n",
            ),
        ]
        if self.snap.files is not None:
            over = self.snap.files.filter(F.col("rejected_lines") > MAX_REJECTS_PER_FILE)
            parts.append(_violation(over, "reject_budget", "source_file", F.lit(None), "rejected_lines"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("check", "subject", "key").agg(F.sum("occurrences").cast("bigint").alias("occurrences"))

    def release(self) -> None:
        """Drop the frames this load cached; call once its results are written."""
        self.fact_source.unpersist()
        self.typed.unpersist()

    # -- new state -----------------------------------------------------------
    def new_fact(self) -> DataFrame:
        """The fact after a full snapshot merge of a validated snapshot.

        With the update, insert and delete arms all unconditional and the
        source unique on emp_id, the merged fact is exactly the source rows;
        the old fact is joined only to report actions.
        """
        return self.fact_source

    def new_state(self) -> WarehouseState:
        marks = self.sync.marks.withColumn("saved_at", F.localtimestamp())
        return WarehouseState(self.sync.members, marks, self.new_fact())


@dataclass
class LoadOutcome:
    snapshot_date: dt.date
    source: str
    status: str
    state: WarehouseState
    load_id: int | None = None
    violations: int = 0
    counts: dict[str, int] = field(default_factory=dict)


def run_load(
    spark: SparkSession,
    store: LoadStore,
    state: WarehouseState,
    snap: SnapshotInput,
    base_load_id: int | None = None,
    count_actions: bool = False,
    load_id: int | None = None,
) -> LoadOutcome:
    """Check and publish one snapshot on top of ``state``.

    On success the returned state is read back from the written folder, so
    later loads start from files, not from a growing lineage.
    """
    plan = SnapshotLoad(spark, state, snap)
    try:
        return _check_and_publish(plan, store, state, snap, base_load_id, count_actions, load_id)
    finally:
        plan.release()


def _check_and_publish(plan, store, state, snap, base_load_id, count_actions, load_id) -> LoadOutcome:
    # The check count, and the action counts when asked for, come back from one job.
    summary = plan.violations().agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("violations").alias("kind"), F.col("n"),
        *[F.lit(0).cast("long").alias(c) for c in ("inserted", "updated", "deleted", "fact_rows")],
    )
    if count_actions:
        actions = employee_actions(state.fact, plan.fact_source).agg(
            *[F.count(F.when(F.col("action") == a, 1)).alias(name)
              for a, name in (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"))],
            F.coalesce(F.sum("source_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        )
        summary = summary.unionByName(actions.select(F.lit("actions").alias("kind"), F.lit(0).cast("long").alias("n"), "*"))
    rows = {r.kind: r for r in summary.collect()}
    bad = rows["violations"].n
    if bad:
        if snap.rejects is not None:
            store.keep_rejects(snap.rejects, snap.snapshot_date.isoformat())
        return LoadOutcome(snap.snapshot_date, snap.source, "failed", state, violations=bad)
    counts = {}
    if count_actions:
        r = rows["actions"]
        counts = {"inserted": r.inserted, "updated": r.updated, "deleted": r.deleted, "fact_rows": r.fact_rows}
    new = plan.new_state()
    tables = {MEMBERS_TABLE: new.members, MARKS_TABLE: new.marks, FACT_TABLE: new.fact}
    if snap.rejects is not None:
        tables[REJECTS_TABLE] = snap.rejects
    info = store.publish(
        tables, snap.snapshot_date, snap.source, base_load_id=base_load_id, load_id=load_id, measures=load_measures()
    )
    return LoadOutcome(
        snap.snapshot_date, snap.source, "published", state_from_load(store, info), load_id=info.load_id, counts=counts
    )


def restore_load(store: LoadStore, load_id: int) -> LoadInfo:
    """Make the tables of an earlier load current again, as a new load; what was published since stays for audits.

    The newest high-water marks are kept, so no key issued since is issued again.
    """
    newest, wanted = store.latest(), store.get(load_id)
    if wanted is None:
        raise ValueError(f"load {load_id} was never published in {store.root}")
    tables = {
        MEMBERS_TABLE: store.read(wanted, MEMBERS_TABLE),
        MARKS_TABLE: store.read(newest, MARKS_TABLE),
        FACT_TABLE: store.read(wanted, FACT_TABLE),
    }
    return store.publish(tables, wanted.snapshot_date, "restored", base_load_id=load_id, measures=load_measures())


def load_measures() -> dict[str, list[Column]]:
    """What a load's marker records: rows per dimension and in the fact, and the marks."""
    of = {d: F.col("dimension") == d for d in DIMENSION_NAMES}
    return {
        MEMBERS_TABLE: [F.count_if(own).alias(d) for d, own in of.items()],
        MARKS_TABLE: [F.max(F.when(own, F.col("high_water").cast("long"))).alias(d) for d, own in of.items()],
        FACT_TABLE: [F.count(F.lit(1)).alias("employee")],
    }


def load_history(store: LoadStore) -> DataFrame:
    """Rows and high-water mark of every table of every published load, from the markers alone."""
    rows = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("measures")[table][name], F.lit(0)).cast("long").alias("row_count"),
            F.col("measures")[MARKS_TABLE][name].cast("smallint").alias("high_water"),
        )
        for name, table in [(d, MEMBERS_TABLE) for d in DIMENSION_NAMES] + [("employee", FACT_TABLE)]
    ]
    folder = F.element_at(F.split("folder", "/"), -1).alias("load_folder")
    return store.markers().select("snapshot_date", folder, F.inline(F.array(*rows))).select(
        "snapshot_date", "table_name", "row_count", "high_water", "load_folder"
    )


def load_and_view(
    spark: SparkSession,
    store: LoadStore,
    state: WarehouseState,
    snap: SnapshotInput,
    as_of,
) -> DataFrame:
    """Load one snapshot and return the published fact with computed columns."""
    outcome = run_load(spark, store, state, snap)
    return fact_view(outcome.state.fact, as_of)


def snapshot_dates(df: DataFrame) -> list[dt.date]:
    """Distinct snapshot dates in ascending order (one small row per snapshot)."""
    return [r[0] for r in df.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def action_counts(plan: SnapshotLoad) -> DataFrame:
    """Per table, keys a load of the plan's snapshot would insert, update, delete or leave.

    Members are keyed by (dimension, member_id) and employees by emp_id; an
    emp_id held by several old rows counts once. A snapshot that fails its
    checks changes nothing, so then every old key is unchanged.
    """
    old = plan.state
    failed = plan.violations().limit(1).count() > 0
    new_members = old.members if failed else plan.sync.members

    member_cols = ["member_desc", "parent_id", "start_time", "end_time"]
    o = old.members.select("dimension", "member_id", F.struct(*member_cols).alias("_o"))
    n = new_members.select("dimension", "member_id", F.struct(*member_cols).alias("_n"))
    dims = o.join(n, ["dimension", "member_id"], "full_outer").select(
        F.col("dimension").alias("table_name"),
        F.when(F.col("_o").isNull(), "insert")
        .when(F.col("_n").isNull(), "delete")
        .when(~F.col("_o").eqNullSafe(F.col("_n")), "update")
        .otherwise("unchanged").alias("action"),
    )
    if failed:
        emp = old.fact.select("emp_id").distinct().select(F.lit("employee").alias("table_name"), F.lit("unchanged").alias("action"))
    else:
        emp = employee_actions(old.fact, plan.fact_source).select(F.lit("employee").alias("table_name"), "action")
    counts = dims.unionByName(emp).groupBy("table_name").agg(
        *[F.count(F.when(F.col("action") == a, 1)).alias(name) for a, name in
          [("insert", "inserted"), ("update", "updated"), ("delete", "deleted"), ("unchanged", "unchanged")]]
    )
    tables = plan.spark.createDataFrame([(d.name,) for d in DIMENSIONS] + [("employee",)], "table_name string")
    return tables.join(counts, "table_name", "left").select(
        "table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                        ("inserted", "updated", "deleted", "unchanged")]
    )
