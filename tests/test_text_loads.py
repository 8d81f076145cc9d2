"""Loads from text files, and a deliberately empty load after one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import warehouse_jobs
from starloom.plans.load import run_load, staged_input
from starloom.plans.state import state_from_load
from starloom.sources.feed import read_lines
from starloom.sources.store import LoadStore

DATE = "2022-11-18"


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_across_blocks(spark, tmp_path, small_blocks):
    wanted = {(f"{f}.txt", i, f"{f}{i}" + "x" * (i % 50)) for f in "ab" for i in range(1, 401)}
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("".join(f"{line}\n" for _, _, line in sorted(w for w in wanted if w[0] == name)))
    found = read_lines(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 2
    assert {(r.source_file.rsplit("/", 1)[1], r.line_no, r.line) for r in found.collect()} == wanted


def test_text_files_load_and_an_empty_load_retires_everyone(spark, sf0001, tmp_path):
    feed = spark.read.parquet(f"{sf0001}/hr_feed_lines.parquet").filter(F.col("snapshot_date") == DATE)
    files: dict[str, list[str]] = {}
    for r in feed.orderBy("source_file", "line_no").collect():
        files.setdefault(r.source_file, []).append(r.line)
    (tmp_path / "in").mkdir()
    for i, lines in enumerate(files.values()):
        (tmp_path / "in" / f"{i}.txt").write_bytes("".join(f"{x}\n" for x in lines).encode())
    root = str(tmp_path / "warehouse")
    loaded = warehouse_jobs.load_text_files(spark, str(tmp_path / "in"), DATE, root)
    expected = warehouse_jobs.load_snapshot_file(spark, sf0001, DATE)
    stored = ["emp_id", "name", "salary", "hire_date", "termination_date", "age", "bad_hiring"]
    assert loaded.count() == expected.count() > 0
    assert loaded.select(stored).exceptAll(expected.select(stored)).isEmpty()

    store = LoadStore(spark, root)
    state = state_from_load(store, store.latest())
    nobody = spark.read.parquet(f"{sf0001}/hr_staged_rows.parquet")
    assert run_load(spark, store, state, staged_input(nobody, "2023-01-01")).status == "failed"
    emptied = run_load(spark, store, state, staged_input(nobody, "2023-01-01", allow_empty=True))
    assert emptied.status == "published"
    assert emptied.state.fact.isEmpty() and emptied.state.members.isEmpty()
    assert emptied.state.mark_values() == state.mark_values()
