"""Streaming jobs over arriving feed files and staged rows.

Each job reads its table as a file stream, processes every micro-batch
with ``foreachBatch`` and keeps progress in Spark's checkpoint folder under
the session's shared checkpoint folder; the returned frame is the final
result once everything available has been consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.plans.fact import fact_view
from starloom.plans.history import headcount_by_month, headcount_rows
from starloom.plans.load import classified_feed, feed_input, run_load
from starloom.plans.model import MAX_REJECTS_PER_FILE
from starloom.plans.state import published_state, state_from_load
from starloom.sources.store import LoadStore, shared_folder
from starloom.sources.tables import ensure_table, read_table, table_path
from starloom.streaming.partials import file_stream, read_partials, run_stream, write_partial
from starloom.streaming.release import release_whole_snapshots, released_snapshots

AS_OF = dt.date(2022, 11, 18)

SNAPSHOT_LOADS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("lines", T.LongType()),
])
MANIFEST = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("line_count", T.LongType()),
])
FILE_COUNTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("rejected_lines", T.LongType()),
])
LINE_COUNTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("text_hash", T.BinaryType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("first_line", T.IntegerType()),
    T.StructField("first_kind", T.StringType()),
])
HEADCOUNT_ROWS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("department_key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("emp_id", T.LongType()),
])


def _schema_of(spark: SparkSession, base: str, name: str) -> T.StructType:
    return read_table(spark, base, name).schema


# -- file quality ----------------------------------------------------------------

_KINDS = ["header", "data", "reject"]


def _place(line_no: str, kind: str) -> Column:
    """A line's number and kind as one number in line order, so that the first of many is found by hashing, without a sort."""
    return F.col(line_no).cast("long") * len(_KINDS) + F.array_position(F.lit(_KINDS), F.col(kind)) - 1


def _kind_at(place: str) -> Column:
    return F.get(F.lit(_KINDS), (F.col(place) % len(_KINDS)).cast("int"))


def file_quality(spark: SparkSession, partial_root: str) -> DataFrame:
    """Final per-file quality from the committed partials of every batch.

    A data line is a duplicate when its text occurs on an earlier line of
    the same file; per (file, text) that is every data line but the first
    occurrence, unless the first occurrence was not a data line (line 1).
    """
    counts = read_partials(spark, f"{partial_root}/files", FILE_COUNTS).groupBy("source_file").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.sum("data_lines").alias("data_lines"),
        F.sum("rejected_lines").alias("rejected_lines"),
    )
    per_text = read_partials(spark, f"{partial_root}/lines", LINE_COUNTS).groupBy("source_file", "text_hash").agg(
        F.sum("data_lines").alias("n"),
        F.min(_place("first_line", "first_kind")).alias("first"),
    )
    dups = per_text.groupBy("source_file").agg(
        F.sum(F.when(_kind_at("first") == "data", F.col("n") - 1).otherwise(F.col("n"))).alias("duplicate_lines")
    )
    return counts.join(dups, "source_file", "left").select(
        "source_file",
        "snapshot_date",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("rejected_lines").cast("bigint").alias("rejected_lines"),
        (F.col("rejected_lines") <= MAX_REJECTS_PER_FILE).alias("load_allowed"),
        F.coalesce(F.col("duplicate_lines"), F.lit(0)).cast("bigint").alias("duplicate_lines"),
    )


def stream_file_quality(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per arriving feed file: accepted and rejected lines, reject budget and repeated lines.

    With a stable ``root`` a restarted run resumes after the last committed
    batch and reports the same totals.
    """
    root = root or shared_folder(spark, "file-quality")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The first occurrence may be a header or reject of an earlier batch, so every kind is kept, as a hash.
        lines = classified_feed(batch).filter(F.col("kind") != "blank").select(
            "source_file", "snapshot_date", "line_no", "kind", F.unhex(F.md5("text")).alias("text_hash")
        ).persist()
        files = lines.groupBy("source_file").agg(
            F.min("snapshot_date").alias("snapshot_date"),
            F.count(F.when(F.col("kind") == "data", 1)).alias("data_lines"),
            F.count(F.when(F.col("kind") == "reject", 1)).alias("rejected_lines"),
        )
        texts = lines.groupBy("source_file", "text_hash").agg(
            F.count(F.when(F.col("kind") == "data", 1)).alias("data_lines"),
            F.min("line_no").cast("int").alias("first_line"),
            F.min(_place("line_no", "kind")).alias("_first"),
        ).withColumn("first_kind", _kind_at("_first")).drop("_first")
        write_partial(files, f"{root}/files", batch_id)
        write_partial(texts, f"{root}/lines", batch_id)
        lines.unpersist()

    stream = file_stream(spark, table_path(base, "hr_feed_lines"), _schema_of(spark, base, "hr_feed_lines"))
    run_stream(stream, handle, f"{root}/_checkpoint")
    return file_quality(spark, root)


# -- staged headcount ----------------------------------------------------------------

def stream_staged_headcount(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Monthly headcount by department, kept current as staged files arrive.

    Each batch adds distinct (snapshot, department, status, emp_id) rows
    keyed by the snapshot they belong to, so a late file corrects its own
    month; the final counts take the distinct rows over all batches.
    """
    root = root or shared_folder(spark, "staged-headcount")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = headcount_rows(batch).select("snapshot_date", "department_key", "status", "emp_id").distinct()
        write_partial(rows, f"{root}/rows", batch_id)

    stream = file_stream(spark, table_path(base, "hr_staged_rows"), _schema_of(spark, base, "hr_staged_rows"))
    run_stream(stream, handle, f"{root}/_checkpoint")
    return headcount_by_month(read_partials(spark, f"{root}/rows", HEADCOUNT_ROWS))


def _manifest(spark: SparkSession, base: str) -> DataFrame:
    """The announced files; none where senders announce nothing."""
    return ensure_table(spark, table_path(base, "hr_feed_manifest"), MANIFEST)


def stream_snapshot_release(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per announced snapshot: what has arrived of it, and when it was whole and could be released for loading.

    With a stable ``root`` a restarted run goes on where the last one stopped
    and releases nothing twice.
    """
    root = root or shared_folder(spark, "snapshot-release")
    return release_whole_snapshots(spark, table_path(base, "hr_feed_lines"), _manifest(spark, base), root)


# -- feed loads ----------------------------------------------------------------------

def _loadable(spark: SparkSession, root: str, manifest: DataFrame, schema: T.StructType) -> list[tuple[dt.date, int, DataFrame]]:
    """Date, number of lines and lines of each snapshot that may be loaded, in order of arrival.

    Announced snapshots are those that were released. One that nobody
    announced counts as complete, since nothing says what it lacks.
    """
    staged = read_partials(spark, f"{root}/lines", schema).dropDuplicates(["line_id"])
    unannounced = staged.join(manifest.select("snapshot_date").distinct(), "snapshot_date", "left_anti")
    found = {r["snapshot_date"]: spark.read.schema(schema).parquet(r["folder"]) for r in released_snapshots(spark, root).collect()}
    summary = F.count(F.lit(1)).alias("lines"), F.max("received_at").alias("arrived")
    out = [(r["arrived"], d, r["lines"], lines) for d, lines in found.items() for r in [lines.agg(*summary).first()]]
    out += [(r["arrived"], r["snapshot_date"], r["lines"], unannounced) for r in unannounced.groupBy("snapshot_date").agg(*summary).collect()]
    return [(d, n, lines) for _, d, n, lines in sorted(out, key=lambda row: row[:2])]


def stream_feed_loads(spark: SparkSession, base: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Keep the warehouse loaded with the newest complete feed snapshot as files arrive.

    Batches only stage lines. Once everything available is staged, each
    snapshot that is released, or that nobody announced, is loaded once, in
    order of arrival: on top of the last load when its date is newer, or
    again on top of the state that load started from when lines were added
    to it since. Older snapshots are ignored. Loads and the number
    of lines they took are the progress record, so a restarted stream, or a
    file delivered twice, loads nothing again.
    """
    root = root or shared_folder(spark, "feed-stream")
    store = LoadStore(spark, f"{root}/warehouse")
    log = read_table(spark, base, "wh_load_log")
    initial_date = log.filter(F.col("status") == "published").agg(F.max("snapshot_date")).collect()[0][0]
    manifest = _manifest(spark, base)
    release_whole_snapshots(spark, table_path(base, "hr_feed_lines"), manifest, root)
    loaded = ensure_table(spark, f"{root}/loaded", SNAPSHOT_LOADS)
    taken = {r["snapshot_date"]: r["lines"] for r in loaded.groupBy("snapshot_date").agg(F.max("lines").alias("lines")).collect()}
    for d, lines, rows in _loadable(spark, root, manifest, _schema_of(spark, base, "hr_feed_lines")):
        latest = store.latest()
        last_date = latest.snapshot_date if latest else initial_date
        if taken.get(d) == lines or (last_date is not None and (d < last_date or (d == last_date and latest is None))):
            continue
        base_info = latest
        if latest and d == last_date:
            base_info = store.get(latest.base_load_id) if latest.base_load_id else None
        state = state_from_load(store, base_info) if base_info else published_state(spark, base)
        run_load(spark, store, state, feed_input(rows, d), base_load_id=base_info.load_id if base_info else None)
        spark.createDataFrame([(d, lines)], SNAPSHOT_LOADS).coalesce(1).write.mode("append").parquet(f"{root}/loaded")
    latest = store.latest()
    fact = state_from_load(store, latest).fact if latest else published_state(spark, base).fact
    return fact_view(fact, as_of)
