"""Releasing a delivered snapshot once every announced line of all its files has arrived.

Loading part of a snapshot would delete everybody who is missing from it, so
arriving lines are staged and held back. A stateful stream over the staged
lines remembers, for each stretch of a file, which line numbers have arrived
and when first. Batch boundaries, repeated deliveries and restarts don't
change what it knows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starloom.functions.convert import epoch_micros, from_epoch_micros
from starloom.operators.sizing import bounded_broadcast
from starloom.sources.tables import ensure_table
from starloom.streaming.partials import file_stream, read_partials, run_stream, write_partial

#: Line numbers that one state holds; a longer file has several.
STRETCH = 1 << 16
NEVER = np.iinfo(np.int64).max
ARRIVALS = "source_file string, stretch long, arrived long, surplus long, complete_at long"
RELEASED = T.StructType([T.StructField("snapshot_date", T.DateType()), T.StructField("folder", T.StringType())])


def _note_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, size: int) -> Iterator[pd.DataFrame]:
    """First arrival of every line number of a stretch, kept as compressed microseconds; out come its counts."""
    file, stretch = key
    first = np.frombuffer(zlib.decompress(state.get[0]), dtype=np.int64).copy() if state.exists else np.full(size, NEVER)
    count = 0
    for rows in batches:
        np.minimum.at(first, rows["line_no"].to_numpy() - stretch * size, rows["received"].to_numpy())
        count = int(rows["line_count"].iloc[0])
    state.update((zlib.compress(first.tobytes(), 1),))
    number = stretch * size + np.arange(size)
    wanted, here = (number >= 1) & (number <= count), first < NEVER
    known = first[wanted & here]
    yield pd.DataFrame({
        "source_file": [file], "stretch": [stretch], "arrived": [len(known)], "surplus": [int((here & ~wanted).sum())],
        "complete_at": [int(known.max()) if len(known) else -NEVER],
    })


def watch_arrivals(spark: SparkSession, manifest: DataFrame, schema: T.StructType, root: str) -> None:
    """Bring the counts below ``root`` up to date with the lines staged there; files that nobody announced are ignored."""
    staged = spark.readStream.schema(schema).parquet(f"{root}/lines")
    announced = bounded_broadcast(manifest.select("source_file", F.col("line_count").cast("long").alias("line_count")))
    lines = staged.join(announced, "source_file").select(
        "source_file", "line_count", F.col("line_no").cast("long").alias("line_no"), epoch_micros("received_at").alias("received"),
        F.floor(F.col("line_no") / STRETCH).alias("stretch"),
    )
    size = STRETCH

    def note(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        yield from _note_arrivals(key, batches, state, size)

    counts = lines.groupBy("source_file", "stretch").applyInPandasWithState(
        note, ARRIVALS, "first binary", "update", GroupStateTimeout.NoTimeout
    )
    run_stream(
        counts,
        lambda batch, batch_id: write_partial(batch.withColumn("version", F.lit(batch_id).cast("long")), f"{root}/arrivals", batch_id),
        f"{root}/_arrivals_checkpoint",
        mode="update",
    )


def snapshot_progress(spark: SparkSession, manifest: DataFrame, root: str) -> DataFrame:
    """One row per announced snapshot: whole files, missing and surplus lines, and when its last announced line arrived."""
    kept = T.StructType.fromDDL(f"{ARRIVALS}, version long")
    newest = read_partials(spark, f"{root}/arrivals", kept).groupBy("source_file", "stretch").agg(
        F.max(F.struct("version", "arrived", "surplus", "complete_at")).alias("now")
    )
    per_file = newest.groupBy("source_file").agg(*[of(f"now.{c}").alias(c) for of, c in ((F.sum, "arrived"), (F.sum, "surplus"), (F.max, "complete_at"))])
    missing = F.col("line_count") - F.coalesce("arrived", F.lit(0))
    files = manifest.select("source_file", "snapshot_date", "line_count").join(per_file, "source_file", "left")
    return files.groupBy("snapshot_date").agg(
        F.count("*").alias("announced_files"),
        F.count_if(missing == 0).alias("whole_files"),
        F.sum(missing).cast("long").alias("missing_lines"),
        F.coalesce(F.sum("surplus"), F.lit(0)).cast("long").alias("surplus_lines"),
        F.max("complete_at").alias("_complete_at"),
    ).withColumn("released_at", F.when(F.col("missing_lines") == 0, from_epoch_micros("_complete_at"))).drop("_complete_at")


def _announced_lines(spark: SparkSession, manifest: DataFrame, schema: T.StructType, root: str, date) -> DataFrame:
    """Exactly the announced lines of one snapshot; of a line that came again, the first arrival."""
    files = manifest.filter(F.col("snapshot_date") == F.lit(date)).select("source_file", "line_count")
    lines = read_partials(spark, f"{root}/lines", schema).join(bounded_broadcast(files), "source_file")
    first = Window.partitionBy("source_file", "line_no").orderBy("received_at", "line_id")
    return (
        lines.filter(F.col("line_no").between(1, F.col("line_count")))
        .withColumn("_n", F.row_number().over(first)).filter("_n = 1")
        .withColumn("snapshot_date", F.lit(date)).select(*schema.names)
    )


def released_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """``snapshot_date`` and ``folder`` (of its lines) of every released snapshot."""
    log = ensure_table(spark, f"{root}/released_log", RELEASED)
    return log.groupBy("snapshot_date").agg(F.min("folder").alias("folder"))


def release_whole_snapshots(spark: SparkSession, lines: str, manifest: DataFrame, root: str) -> DataFrame:
    """Stage what has arrived in the table at ``lines``, release each whole snapshot once, and return ``snapshot_progress``.

    ``manifest`` announces the files (``source_file``, ``snapshot_date``,
    ``line_count``). A released snapshot's lines get a folder of their own,
    which is entered in the log after it is written; a run that stops in
    between writes them anew and enters that folder alone.
    """
    schema = spark.read.parquet(lines).schema
    run_stream(file_stream(spark, lines, schema), lambda batch, i: write_partial(batch, f"{root}/lines", i), f"{root}/_checkpoint")
    if not read_partials(spark, f"{root}/lines", schema).isEmpty():
        watch_arrivals(spark, manifest, schema, root)
    progress = snapshot_progress(spark, manifest, root)
    due = progress.filter("released_at is not null").join(released_snapshots(spark, root), "snapshot_date", "left_anti")
    for row in due.select("snapshot_date").collect():
        folder = f"{root}/released/{row['snapshot_date']}-{uuid.uuid4().hex[:8]}"
        _announced_lines(spark, manifest, schema, root, row["snapshot_date"]).write.parquet(folder)
        spark.createDataFrame([(row["snapshot_date"], folder)], RELEASED).coalesce(1).write.mode("append").parquet(f"{root}/released_log")
    return progress
