"""Warehouse jobs: loads, dry runs, dimension syncs, merges and checks.

Each job takes the session and the folder holding the tables, and returns
a DataFrame. Snapshot dates and ``as_of`` are keyword parameters. Jobs that
publish write load folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.convert import parse_emp_id
from starloom.functions.text import norm
from starloom.operators.checks import check_delete_restrict as restrict_deletes
from starloom.operators.checks import check_primary_key
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.members import distinct_members, lookup_existing_keys as attach_existing_keys
from starloom.operators.merge import merge_delete_missing as delete_missing
from starloom.operators.merge import merge_insert, merge_update_all, merge_update_changed
from starloom.plans.dimensions import overrides_by_name
from starloom.plans.fact import changed_employee_columns, employee_actions, fact_view, merge_fact
from starloom.plans.load import (
    SnapshotLoad,
    action_counts,
    feed_input,
    load_and_view,
    load_history,
    restore_load,
    run_load,
    snapshot_dates,
    staged_input,
)
from starloom.plans.model import BY_NAME, DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA
from starloom.plans.replay import replay
from starloom.plans.reports import headcount_by_load
from starloom.plans.staging import coerce_types, column_bounds, conversion_failures as failures_of, merge_cardinality
from starloom.plans.staging import required_keys, typed
from starloom.plans.state import FACT_TABLE, MARKS_TABLE, MEMBERS_TABLE, WarehouseState, empty_state, published_state, state_from_load
from starloom.sources.feed import read_lines
from starloom.sources.store import LOG_SCHEMA, LoadStore, shared_folder
from starloom.sources.tables import as_date, read_table, snapshot_rows

AS_OF = dt.date(2022, 11, 18)


def _store(spark: SparkSession, name: str, root: str | None = None) -> LoadStore:
    """The warehouse folder: ``root`` when given (a deployment's stable folder), else a fresh one."""
    return LoadStore(spark, root or shared_folder(spark, name))


def _staged(spark, base):
    return read_table(spark, base, "hr_staged_rows")


def _feed(spark, base):
    return read_table(spark, base, "hr_feed_lines")


def _plan(spark, base, snapshot_date) -> SnapshotLoad:
    return SnapshotLoad(spark, published_state(spark, base), staged_input(_staged(spark, base), snapshot_date))


def _empty_fact(spark) -> DataFrame:
    return spark.createDataFrame([], FACT_SCHEMA)


# -- whole loads -------------------------------------------------------------

def _current_state(spark: SparkSession, base: str, store: LoadStore) -> WarehouseState:
    """The store's last published load, or the published ``wh_`` tables before its first."""
    latest = store.latest()
    return state_from_load(store, latest) if latest else published_state(spark, base)


def load_snapshot_file(
    spark: SparkSession, base: str, snapshot_date="2022-11-18", as_of=AS_OF, root: str | None = None
) -> DataFrame:
    """Load one delivered snapshot from raw feed lines and return the published fact view."""
    store = _store(spark, "load-feed", root)
    snap = feed_input(_feed(spark, base), snapshot_date)
    return load_and_view(spark, store, _current_state(spark, base, store), snap, as_of)


def load_text_files(spark: SparkSession, path, snapshot_date, root: str, as_of=AS_OF) -> DataFrame:
    """Load the snapshot in the text files of ``path`` (a file, folder or glob) and return the published fact view.

    The load builds on the last one in ``root``, or on an empty warehouse
    before the first. Rejected lines count as they do for delivered feed lines.
    """
    store = LoadStore(spark, root)
    latest = store.latest()
    state = state_from_load(store, latest) if latest else empty_state(spark)
    lines = read_lines(spark, path).withColumn("snapshot_date", F.lit(as_date(snapshot_date)))
    return load_and_view(spark, store, state, feed_input(lines, snapshot_date), as_of)


def load_staged_snapshot(
    spark: SparkSession, base: str, snapshot_date="2021-01-01", as_of=AS_OF, root: str | None = None
) -> DataFrame:
    """Load one archived staged snapshot and return the published fact view."""
    store = _store(spark, "load-staged", root)
    snap = staged_input(_staged(spark, base), snapshot_date)
    return load_and_view(spark, store, _current_state(spark, base, store), snap, as_of)


def replay_snapshot_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rebuild from nothing: every staged snapshot, then every feed snapshot, in date order."""
    staged, feed = _staged(spark, base), _feed(spark, base)
    attempts = replay(spark, _store(spark, "replay", root), staged, snapshot_dates(staged), feed, snapshot_dates(feed))
    return spark.createDataFrame(
        [astuple(a) for a in attempts],
        "snapshot_date date, source string, status string, fact_rows bigint, inserted bigint, updated bigint, deleted bigint",
    )


def resume_interrupted_load(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load every delivered snapshot newer than the last published one, logging each attempt.

    The last published snapshot comes from the delivered load log and, with
    a stable ``root``, from this job's own log, so a second run right after
    a finished one publishes nothing new. Started runs that never finished
    published nothing and are simply redone.
    """
    store = _store(spark, "resume", root)
    delivered = read_table(spark, base, "wh_load_log").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields]
    )
    log = delivered.unionByName(store.log())
    last = log.filter(F.col("status") == "published").agg(F.max("snapshot_date")).collect()[0][0]
    next_id = max((log.agg(F.max("load_id")).collect()[0][0] or 0) + 1, store.next_id())
    feed = _feed(spark, base)
    state = _current_state(spark, base, store)
    fact_rows = state.fact.count()
    rows = []
    for d in snapshot_dates(feed):
        if last is not None and d <= last:
            rows.append((d, "skipped_stale", fact_rows))
            continue
        snap = feed_input(feed, d)
        started = dt.datetime.now()
        store.append_log([(next_id, d, snap.source_path, "started", started, None, None)])
        out = run_load(spark, store, state, snap, load_id=next_id)
        status = out.status
        message = None if status == "published" else f"{out.violations} check violations"
        store.append_log([(next_id, d, snap.source_path, status, started, dt.datetime.now(), message)])
        next_id += 1
        if status == "published":
            state, last = out.state, d
            fact_rows = state.fact.count()
        rows.append((d, status, fact_rows))
    return spark.createDataFrame(rows, "snapshot_date date, action string, fact_rows bigint")


def load_history_report(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """After loading what was delivered: per published load and table, the rows written and the mark saved."""
    root = root or shared_folder(spark, "resume")
    resume_interrupted_load(spark, base, root)
    return load_history(LoadStore(spark, root))


def published_history_report(spark: SparkSession, base: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """After a replay of all snapshots: headcount and bad hires per department in every load it published."""
    root = root or shared_folder(spark, "replay")
    replay_snapshot_history(spark, base, root)
    return headcount_by_load(spark, root, as_of)


def reload_after_empty_load(spark: SparkSession, base: str, snapshot_date="2022-11-18", root: str | None = None) -> DataFrame:
    """Retire everyone by an empty load, load a delivered snapshot again, and list its members with their retired keys.

    Titles with a fixed department follow that department to its new key.
    A reload that fails gives no rows.
    """
    store = _store(spark, "reload", root)
    before = _current_state(spark, base, store)
    nobody = staged_input(_staged(spark, base).limit(0), snapshot_date, allow_empty=True)
    emptied = run_load(spark, store, before, nobody)
    snap = replace(feed_input(_feed(spark, base), snapshot_date), overrides=overrides_by_name(before))
    loaded = run_load(spark, store, emptied.state, snap, base_load_id=emptied.load_id)
    members = _members_and_earlier_keys(loaded.state, before, "retired_id")
    return members if loaded.status == "published" else members.limit(0)


def undo_published_load(
    spark: SparkSession, base: str, kept="2021-01-01", undone="2022-02-01", following="2022-04-01", root: str | None = None
) -> DataFrame:
    """Load two snapshots, undo the second, load a third, and list its members with the keys that the undone load gave them.

    The third load builds on the first, but issues no key of the undone one.
    If any load fails, there are no rows.
    """
    store = _store(spark, "undo", root)
    latest = store.latest()
    state = state_from_load(store, latest) if latest else empty_state(spark)
    first = run_load(spark, store, state, staged_input(_staged(spark, base), kept))
    second = run_load(spark, store, first.state, staged_input(_staged(spark, base), undone), base_load_id=first.load_id)
    if first.load_id is None or second.load_id is None:
        return _members_and_earlier_keys(second.state, second.state, "undone_id").limit(0)
    restored = restore_load(store, first.load_id)
    snap = staged_input(_staged(spark, base), following)
    third = run_load(spark, store, state_from_load(store, restored), snap, base_load_id=restored.load_id)
    members = _members_and_earlier_keys(third.state, second.state, "undone_id")
    return members if third.status == "published" else members.limit(0)


def _members_and_earlier_keys(state: WarehouseState, earlier: WarehouseState, name: str) -> DataFrame:
    """Every member with the key it had in ``earlier`` (column ``name``) and the number of employees who hold it."""
    keys = earlier.members.groupBy("dimension", norm("member_desc").alias("_key")).agg(F.min("member_id").alias(name))
    columns = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.fact_key).alias("member_id")) for d in DIMENSIONS])
    held = state.fact.select("emp_id", F.inline(columns)).groupBy("dimension", "member_id").agg(F.count("*").alias("employees"))
    return (
        state.members.withColumn("_key", norm("member_desc"))
        .join(keys, ["dimension", "_key"], "left")
        .join(held, ["dimension", "member_id"], "left")
        .select("dimension", "member_id", "member_desc", "parent_id", name, F.coalesce("employees", F.lit(0)).alias("employees"))
    )


def self_numbered_situations(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Situations numbered by the warehouse, and the rows whose situation id from the file then names a wrong label.

    This is what keying situations on the file's own ids avoids.
    """
    rows = typed(snapshot_rows(_staged(spark, base), snapshot_date))
    new = distinct_members(rows, {"situation": "situation_desc"}).select("dimension", "member_key", "spelling")
    marks = spark.createDataFrame([("situation", 0)], "dimension string, high_water smallint")
    members = assign_surrogate_keys(new, ["member_key"], marks, "situation_id", partition_by=["dimension"]).select(
        "situation_id", "member_key", F.col("spelling").alias("member_desc")
    )
    held = rows.groupBy(F.col("situation_id_value").alias("situation_id"), norm("situation_desc").alias("_key")).agg(F.count("*").alias("_rows"))
    matches = F.coalesce(F.col("_key") == F.col("member_key"), F.lit(False))
    return (
        held.filter("situation_id is not null").join(members, "situation_id", "full_outer")
        .groupBy("situation_id", "member_desc")
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("fact_rows"),
            F.coalesce(F.sum(F.when(~matches, F.col("_rows"))), F.lit(0)).alias("mislabelled_rows"),
        )
    )


def validate_snapshot(spark: SparkSession, base: str, source="staged", snapshot_date="2022-03-01") -> DataFrame:
    """Every check a load makes on one snapshot, publishing nothing."""
    snap = staged_input(_staged(spark, base), snapshot_date) if source == "staged" else feed_input(_feed(spark, base), snapshot_date)
    return SnapshotLoad(spark, published_state(spark, base), snap).violations()


def load_action_counts(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """What loading one staged snapshot would do to each table, without loading it."""
    return action_counts(_plan(spark, base, snapshot_date))


# -- snapshot views ----------------------------------------------------------

def coerce_employee_types(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Typed values of one staged snapshot, with the columns that failed to convert."""
    return coerce_types(snapshot_rows(_staged(spark, base), snapshot_date))


def conversion_failures(spark: SparkSession, base: str, snapshot_date="2022-03-01") -> DataFrame:
    """Values of one staged snapshot that fail conversion, with their counts."""
    return failures_of(typed(snapshot_rows(_staged(spark, base), snapshot_date)))


def fact_source_rows(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """The fact merge source for one staged snapshot."""
    return _plan(spark, base, snapshot_date).fact_source


def distinct_dimension_members(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Distinct members of all eight dimensions in one staged snapshot, with spellings."""
    rows = snapshot_rows(_staged(spark, base), snapshot_date)
    return distinct_members(rows, {d.name: d.source for d in DIMENSIONS}, with_spellings=True).select(
        "dimension", "member_key", "spelling", "spellings", "rows"
    )


def lookup_existing_keys(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Each member of one staged snapshot with the key it already has, NULL if new."""
    rows = snapshot_rows(_staged(spark, base), snapshot_date)
    members = distinct_members(rows, {d.name: d.source for d in DIMENSIONS}).select("dimension", "member_key")
    published = published_state(spark, base).members
    return attach_existing_keys(members, published).select(
        "dimension", "member_key", F.col("member_id").cast("smallint").alias("member_id"), "published_desc"
    )


def next_high_water_marks(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Per dimension: the mark a load of one staged snapshot saves and the keys it issues."""
    return _plan(spark, base, snapshot_date).sync.stats


def employee_fact_view(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The published fact with age, age group, retention group and bad-hiring flag."""
    return fact_view(published_state(spark, base).fact, as_of)


# -- dimension syncs -----------------------------------------------------------

def _sync_output(spark, base, snapshot_date, name, root: str | None = None) -> DataFrame:
    """Sync one dimension, publish it with its high-water mark, and return what was written.

    The load folder lies below a folder of the dimension's own, so a reader
    of whole warehouses never finds it. A sync that fails (out of keys, a title
    in two departments, a situation id with two labels) writes nothing and
    returns no rows.
    """
    plan = _plan(spark, base, snapshot_date)
    store = LoadStore(spark, f"{root}/dimensions/{name}") if root else _store(spark, f"sync-{name}")
    try:
        if name not in plan.sync.failed:
            marks = plan.sync.marks.filter(F.col("dimension") == name).withColumn("saved_at", F.localtimestamp())
            tables = {MEMBERS_TABLE: plan.sync.dimension(name), MARKS_TABLE: marks}
            info = store.publish(tables, plan.snap.snapshot_date, plan.snap.source)
            members = store.read(info, MEMBERS_TABLE)
        else:
            members = plan.state.dimension(name).limit(0)
    finally:
        plan.release()
    if name == "position":
        return members.select("member_id", "member_desc", F.col("parent_id").alias("department_id"))
    if name == "shift":
        return members.select(
            "member_id", "member_desc",
            F.col("start_time").alias("shift_start_time"), F.col("end_time").alias("shift_end_time"),
        )
    return members.select("member_id", "member_desc")


def sync_department_dim(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """Department members after syncing with one staged snapshot."""
    return _sync_output(spark, base, snapshot_date, "department", root)


def sync_position_dim(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """Position members (with their department) after syncing with one staged snapshot."""
    return _sync_output(spark, base, snapshot_date, "position", root)


def sync_marital_status_dim(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """Marital status members after syncing with one staged snapshot."""
    return _sync_output(spark, base, snapshot_date, "marital_status", root)


def sync_shift_dim(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """Shift members (with start and end times) after syncing with one staged snapshot."""
    return _sync_output(spark, base, snapshot_date, "shift", root)


def sync_race_dim(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """Race members after syncing with one staged snapshot."""
    return _sync_output(spark, base, snapshot_date, "race", root)


def sync_situation_dim(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """Situation members, keyed on the file's situation id, after syncing with one snapshot."""
    return _sync_output(spark, base, snapshot_date, "situation", root)


def sync_citizenship_dim(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """Citizenship members after syncing with one staged snapshot."""
    return _sync_output(spark, base, snapshot_date, "citizenship", root)


def sync_contract_type_dim(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """Contract type members after syncing with one staged snapshot."""
    return _sync_output(spark, base, snapshot_date, "contract_type", root)


# -- fact merges ---------------------------------------------------------------

def merge_fact_employee(spark: SparkSession, base: str, snapshot_date="2021-01-01", root: str | None = None) -> DataFrame:
    """The published fact synced with one staged snapshot (or unchanged if it fails its checks).

    The merged fact is written to a load folder of its own kind, below
    ``root``/fact when given, and read back. A failed merge writes nothing.
    """
    plan = _plan(spark, base, snapshot_date)
    store = LoadStore(spark, f"{root}/fact") if root else _store(spark, "merge-fact")
    try:
        if not plan.violations().isEmpty():
            return plan.state.fact
        merged = merge_fact(plan.state.fact, plan.fact_source)
        return store.read(store.publish({FACT_TABLE: merged}, plan.snap.snapshot_date, plan.snap.source), FACT_TABLE)
    finally:
        plan.release()


def merge_insert_new_employees(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Append-only merge: add the snapshot's employees the fact lacks."""
    plan = _plan(spark, base, snapshot_date)
    return merge_insert(plan.state.fact, plan.fact_source, ["emp_id"])


def _unique_source(plan: SnapshotLoad) -> DataFrame | None:
    """The fact source without NULL ids, or None when an id occurs twice."""
    src = plan.fact_source.filter(F.col("emp_id").isNotNull())
    dup = src.groupBy("emp_id").count().filter(F.col("count") > 1).limit(1).count()
    return None if dup else src


def merge_update_changed_salary(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Type 1 update of salary only, where the snapshot's value differs."""
    plan = _plan(spark, base, snapshot_date)
    src = _unique_source(plan)
    if src is None:
        return spark.createDataFrame([], "emp_id bigint, old_salary double, salary double, changed boolean")
    target = plan.state.fact.select("emp_id", F.col("salary").alias("old_salary"), "salary")
    merged = merge_update_changed(target, src, ["emp_id"], ["salary"])
    return merged.select("emp_id", "old_salary", "salary", "changed")


def merge_update_all_matched(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Overwrite matched fact rows with the snapshot's values, NULLs included."""
    plan = _plan(spark, base, snapshot_date)
    src = _unique_source(plan)
    if src is None:
        return _empty_fact(spark)
    return merge_update_all(plan.state.fact, src, ["emp_id"]).select(*FACT_COLUMNS)


def merge_delete_missing(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Delete fact rows whose employee the snapshot no longer lists."""
    ids = snapshot_rows(_staged(spark, base), snapshot_date).select(parse_emp_id("emp_id").alias("emp_id"))
    return delete_missing(published_state(spark, base).fact, ids.filter(F.col("emp_id").isNotNull()), ["emp_id"])


def classify_employees(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Every employee of the fact and one snapshot as insert, delete, update, unchanged or conflict."""
    plan = _plan(spark, base, snapshot_date)
    return employee_actions(plan.state.fact, plan.fact_source)


def detect_changed_employees(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """For employees in both the fact and one snapshot, the stored columns that changed."""
    plan = _plan(spark, base, snapshot_date)
    return changed_employee_columns(plan.state.fact, plan.fact_source)


# -- checks ----------------------------------------------------------------

def check_dimension_keys(spark: SparkSession, base: str) -> DataFrame:
    """Member keys that are missing or held twice within a dimension."""
    members = read_table(spark, base, "wh_dimension_members")
    return check_primary_key(members, ["member_id"], group_by=["dimension"]).select(
        "dimension", F.col("member_id").cast("smallint").alias("member_id"), "occurrences"
    )


def check_foreign_keys(spark: SparkSession, base: str, snapshot_date="2021-01-01") -> DataFrame:
    """Fact keys and position departments that a load would leave without a member."""
    return _plan(spark, base, snapshot_date).foreign_key_violations()


def check_delete_restrict(spark: SparkSession, base: str, dimension="contract_type", snapshot_date="2021-01-01") -> DataFrame:
    """Members a lone sync of ``dimension`` would delete while still referenced."""
    plan = _plan(spark, base, snapshot_date)
    old = plan.state.dimension(dimension).select("member_id", "member_desc")
    kept = plan.sync.dimension(dimension).select("member_id")
    deleted = old.join(kept, "member_id", "left_anti")
    children = {"fact_rows": (plan.state.fact, BY_NAME[dimension].fact_key)}
    if dimension == "department":
        children["position_rows"] = (plan.state.dimension("position"), "parent_id")
    out = restrict_deletes(deleted, "member_id", children)
    if "position_rows" not in out.columns:
        out = out.withColumn("position_rows", F.lit(0).cast("bigint"))
    return out.select("member_id", "member_desc", "fact_rows", "position_rows")


def check_required_keys(spark: SparkSession, base: str, snapshot_date="2022-03-01") -> DataFrame:
    """Snapshot rows that would leave a required fact key empty."""
    return required_keys(typed(snapshot_rows(_staged(spark, base), snapshot_date)))


def check_column_bounds(spark: SparkSession, base: str, snapshot_date="2022-03-01") -> DataFrame:
    """Text wider than its warehouse column and employee ids out of range."""
    return column_bounds(typed(snapshot_rows(_staged(spark, base), snapshot_date)))


def check_merge_cardinality(spark: SparkSession, base: str, snapshot_date="2021-07-01") -> DataFrame:
    """Keys that would let two snapshot rows update one warehouse row."""
    return merge_cardinality(typed(snapshot_rows(_staged(spark, base), snapshot_date)))


def check_published_state(spark: SparkSession, base: str) -> DataFrame:
    """Broken promises in the published warehouse, one row per finding."""
    fact = read_table(spark, base, "wh_employee")
    members = read_table(spark, base, "wh_dimension_members")
    marks = read_table(spark, base, "wh_key_marks")
    dup_emp = (
        fact.groupBy("emp_id").agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
        .select(F.lit("duplicate_employee").alias("check"), F.lit("wh_employee").alias("subject"),
                F.col("emp_id").cast("string").alias("key"), "occurrences")
    )
    keys = F.array(*[
        F.struct(F.lit(d.fact_key).alias("subject"), F.lit(d.name).alias("dimension"), F.col(d.fact_key).alias("member_id"))
        for d in DIMENSIONS
    ])
    refs = (
        fact.select(F.inline(keys))
        .groupBy("subject", "dimension", "member_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ids = members.select("dimension", "member_id").distinct()
    orphans = refs.join(ids, ["dimension", "member_id"], "left_anti").select(
        F.lit("orphan_key").alias("check"), "subject", F.col("member_id").cast("string").alias("key"), "occurrences"
    )
    departments = members.filter(F.col("dimension") == "department").select(F.col("member_id").alias("parent_id")).distinct()
    orphan_parent = (
        members.filter(F.col("dimension") == "position")
        .join(departments, "parent_id", "left_anti")
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("orphan_parent").alias("check"), F.lit("position").alias("subject"),
                F.col("member_id").cast("string").alias("key"), "occurrences")
    )
    dup_member = (
        members.groupBy("dimension", "member_id").agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit("duplicate_member").alias("check"), F.col("dimension").alias("subject"),
                F.col("member_id").cast("string").alias("key"), "occurrences")
    )
    dims = spark.createDataFrame([(d.name,) for d in DIMENSIONS], "dimension string")
    largest = members.groupBy("dimension").agg(F.max("member_id").alias("largest"))
    low_marks = (
        dims.join(largest, "dimension", "left")
        .join(marks.select("dimension", "high_water"), "dimension", "left")
        .filter(F.col("high_water").isNull() | (F.col("high_water") < F.col("largest")))
        .select(F.lit("mark_below_key").alias("check"), F.col("dimension").alias("subject"),
                F.col("high_water").cast("string").alias("key"), F.lit(1).cast("bigint").alias("occurrences"))
    )
    return dup_emp.unionByName(orphans).unionByName(orphan_parent).unionByName(dup_member).unionByName(low_marks)

