"""Job-level laws on the smallest tables: restarts, replays and stream equivalence."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starloom.plans import warehouse_jobs
from starloom.plans.load import SnapshotLoad, action_counts, run_load, staged_input
from starloom.plans.state import published_state
from starloom.sources.store import LoadStore
from starloom.streaming import jobs as streaming


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_of_feed_equals_loading_newer_snapshots_in_order(spark, sf0001):
    streamed = streaming.stream_feed_loads(spark, sf0001)
    root = tempfile.mkdtemp(prefix="feed-loads-")
    warehouse_jobs.load_snapshot_file(spark, sf0001, snapshot_date="2022-11-01", root=root).count()
    loaded = warehouse_jobs.load_snapshot_file(spark, sf0001, snapshot_date="2022-11-18", root=root)
    assert rows(streamed) == rows(loaded)


def test_resume_skips_stale_and_a_second_run_publishes_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="resume-")
    first = {r.snapshot_date.isoformat(): r.action for r in warehouse_jobs.resume_interrupted_load(
        spark, sf0001, root=root).collect()}
    assert first == {"2022-10-15": "skipped_stale", "2022-11-01": "published", "2022-11-18": "published"}
    published = LoadStore(spark, root).markers().count()
    second = {r.action for r in warehouse_jobs.resume_interrupted_load(spark, sf0001, root=root).collect()}
    assert second == {"skipped_stale"}
    assert LoadStore(spark, root).markers().count() == published


def test_action_counts_for_a_snapshot_just_loaded_are_all_unchanged(spark, sf0001):
    staged = spark.read.parquet(f"{sf0001}/hr_staged_rows.parquet")
    store = LoadStore(spark, tempfile.mkdtemp(prefix="actions-"))
    loaded = run_load(spark, store, published_state(spark, sf0001), staged_input(staged, "2021-01-01"))
    assert loaded.status == "published"
    again = action_counts(SnapshotLoad(spark, loaded.state, staged_input(staged, "2021-01-01")))
    moved = again.filter((F.col("inserted") + F.col("updated") + F.col("deleted")) > 0).collect()
    assert moved == []
    assert again.agg(F.sum("unchanged")).first()[0] > 0


def test_fact_source_and_checks_ignore_row_order_and_partitioning(spark, sf0001):
    staged = spark.read.parquet(f"{sf0001}/hr_staged_rows.parquet")
    shuffled = staged.repartition(7, F.rand(5)).sortWithinPartitions(F.rand(9))
    for day in ("2021-01-01", "2022-03-01"):
        a = SnapshotLoad(spark, published_state(spark, sf0001), staged_input(staged, day))
        b = SnapshotLoad(spark, published_state(spark, sf0001), staged_input(shuffled, day))
        assert rows(a.fact_source) == rows(b.fact_source)
        assert rows(a.violations()) == rows(b.violations())
        assert rows(a.sync.members) == rows(b.sync.members)
