"""Jobs over delivered feed lines and file arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.convert import epoch_micros
from starloom.plans.load import HEADER, classified_feed
from starloom.plans.model import MAX_REJECTS_PER_FILE, STAGED_FIELDS
from starloom.sources.feed import accepted_rows, file_summary, rejected_lines
from starloom.sources.store import LoadStore, shared_folder
from starloom.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return classified_feed(read_table(spark, base, "hr_feed_lines"))


def parse_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Accepted feed lines as the 18 staging text fields, bound by position."""
    return accepted_rows(_lines(spark, base), STAGED_FIELDS).withColumn("line_no", F.col("line_no").cast("int"))


def quarantine_feed_lines(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rejected feed lines with their reason, and whether their file is over the reject budget.

    They are written to the ``rejects`` folder of the warehouse at ``root``
    (else of a fresh shared folder) and read back.
    """
    rejects = rejected_lines(_lines(spark, base), MAX_REJECTS_PER_FILE).withColumn("line_no", F.col("line_no").cast("int"))
    store = LoadStore(spark, root or shared_folder(spark, "quarantine"))
    return spark.read.parquet(store.keep_rejects(rejects, "feed"))


def feed_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: line counts, rejects, header and line-ending checks, load allowed."""
    return file_summary(_lines(spark, base), HEADER, MAX_REJECTS_PER_FILE).select(
        "source_file", "snapshot_date", "received_at", "lines", "blank_lines", "data_lines", "rejected_lines",
        "header_ok", "crlf", "load_allowed",
    )


def duplicate_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Data lines delivered more than once within one snapshot, with their first place."""
    return repeated_lines(_lines(spark, base))


def repeated_lines(classified: DataFrame) -> DataFrame:
    """Lines (other than headers and blanks) occurring twice or more per snapshot.

    One aggregation keyed on (snapshot, text); count and min are partial
    aggregates, so a line repeated very often costs no more than a rare one.
    """
    lines = classified.filter(F.col("kind").isin("data", "reject"))
    return (
        lines.groupBy("snapshot_date", F.col("text").alias("line"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(F.struct("source_file", "line_no")).alias("_first"),
        )
        .filter(F.col("occurrences") > 1)
        .select(
            "snapshot_date",
            "line",
            "occurrences",
            F.col("_first.source_file").alias("first_file"),
            F.col("_first.line_no").cast("int").alias("first_line_no"),
        )
    )


def _late_files(files: DataFrame, table_name: str) -> DataFrame:
    """Files that arrived after a file of a newer snapshot.

    ``files`` has one row per file (source_file, snapshot_date, arrived_at).
    Two windows over the file list, no self-join: the newest snapshot among
    files that arrived strictly earlier, and the earliest arrival among files
    of any newer snapshot. The file list grows with files, not rows.
    """
    micros = epoch_micros("arrived_at")
    days = F.unix_date(F.col("snapshot_date"))
    by_arrival = Window.partitionBy("table_name").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    by_date_desc = Window.partitionBy("table_name").orderBy(days.desc()).rangeBetween(Window.unboundedPreceding, -1)
    marked = files.withColumn("table_name", F.lit(table_name)).select(
        "table_name",
        "source_file",
        "snapshot_date",
        "arrived_at",
        F.max("snapshot_date").over(by_arrival).alias("newer_snapshot_date"),
        F.min("arrived_at").over(by_date_desc).alias("_first_newer"),
    )
    late = (F.col("_first_newer") < F.col("arrived_at")) & (F.col("newer_snapshot_date") > F.col("snapshot_date"))
    lag = F.floor((epoch_micros("arrived_at") - epoch_micros("_first_newer")) / F.lit(86_400_000_000)).cast("int")
    return marked.filter(late).select(
        "table_name", "source_file", "snapshot_date", "arrived_at", "newer_snapshot_date", lag.alias("lag_days")
    )


def late_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot files of both tables that arrived after a file of a newer snapshot."""
    feed = (
        read_table(spark, base, "hr_feed_lines")
        .groupBy("source_file")
        .agg(F.min("snapshot_date").alias("snapshot_date"), F.min("received_at").alias("arrived_at"))
    )
    staged = (
        read_table(spark, base, "hr_staged_rows")
        .groupBy("source_file")
        .agg(F.min("snapshot_date").alias("snapshot_date"), F.min("staged_at").alias("arrived_at"))
    )
    return _late_files(feed, "hr_feed_lines").unionByName(_late_files(staged, "hr_staged_rows"))
