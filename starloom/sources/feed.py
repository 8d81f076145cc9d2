"""Delivered delimited files: line classification, parsing and quarantine.

Feed files arrive as raw lines (one row per line with its file, line number
and arrival time). Line 1 of each file is a header and is skipped unread.
Every line loses one trailing carriage return; lines then empty are blank
and skipped. The rest split on the separator with no quoting: a line is
accepted with exactly the expected field count and no field wider than the
limit, and rejected otherwise. Everything here is per-line column
expressions, so parsing is a narrow map with no shuffle.

``read_delimited`` reads the same format straight from text files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.sizing import bounded_broadcast

CR = "\r"
BOM = "\ufeff"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith(CR), F.left(line, F.length(line) - 1)).otherwise(line)


def classify_lines(lines: DataFrame, field_count: int, max_width: int, sep: str = "\t") -> DataFrame:
    """Add ``text``, ``fields``, ``field_count``, ``kind`` and ``reason`` to feed lines.

    ``kind`` is 'header' (line 1), 'blank', 'data' or 'reject'; ``reason`` is
    'field_count' or 'too_long' for rejects.
    """
    text = strip_cr(F.col("line"))
    fields = F.split(F.col("text"), sep, -1)
    # Only a line longer than the limit can have such a field.
    too_long = (F.length("text") > max_width) & F.exists(F.col("fields"), lambda f: F.length(f) > max_width)
    reason = (
        F.when(F.col("kind0") != "line", F.lit(None))
        .when(F.col("field_count") != field_count, F.lit("field_count"))
        .when(too_long, F.lit("too_long"))
    )
    kind0 = F.when(F.col("line_no") == 1, "header").when(F.col("text") == "", "blank").otherwise("line")
    return (
        lines.withColumn("text", text)
        .withColumn("kind0", kind0)
        .withColumn("fields", F.when(F.col("kind0") == "line", fields))
        .withColumn("field_count", F.size("fields"))
        .withColumn("reason", reason)
        .withColumn(
            "kind",
            F.when(F.col("kind0") != "line", F.col("kind0"))
            .when(F.col("reason").isNotNull(), "reject")
            .otherwise("data"),
        )
        .drop("kind0")
    )


def named_fields(field_names: Sequence[str]) -> list[Column]:
    """The fields of a classified line by name; empty or absent means NULL."""
    fields = [(name, F.get("fields", F.lit(i))) for i, name in enumerate(field_names)]
    return [F.when(value != "", value).alias(name) for name, value in fields]


def accepted_rows(
    classified: DataFrame,
    field_names: Sequence[str],
    keep: Sequence[str] = ("source_file", "snapshot_date", "line_no"),
) -> DataFrame:
    """Accepted lines as named text fields, bound by position; empty means NULL."""
    return classified.filter(F.col("kind") == "data").select(*keep, *named_fields(field_names))


def rejected_lines(classified: DataFrame, max_rejects: int) -> DataFrame:
    """Rejected lines with their reason and whether their file is over budget.

    Only the names of files over budget are joined back. They are broadcast
    after a size check, so the rejects of a file that is mostly garbage stay
    in the tasks that read them.
    """
    rejects = classified.filter(F.col("kind") == "reject")
    over = rejects.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > max_rejects)
    over = over.select("source_file", F.lit(True).alias("_over"))
    return rejects.join(bounded_broadcast(over), "source_file", "left").select(
        "source_file", "snapshot_date", "line_no", "line", "reason",
        F.col("field_count").cast("int").alias("field_count"),
        F.coalesce("_over", F.lit(False)).alias("file_failed"),
    )


def file_summary(classified: DataFrame, header: str, max_rejects: int) -> DataFrame:
    """One row per file: line counts by kind, header and line-ending checks."""
    header_text = F.regexp_replace(F.col("text"), f"^{BOM}", "")
    return classified.groupBy("source_file").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("kind") == "data", 1)).alias("data_lines"),
        F.count(F.when(F.col("kind") == "reject", 1)).alias("rejected_lines"),
        F.coalesce(F.max(F.when(F.col("kind") == "header", header_text == F.lit(header))), F.lit(False)).alias("header_ok"),
        F.bool_and(F.col("line").endswith(CR)).alias("crlf"),
    ).withColumn("load_allowed", F.col("rejected_lines") <= max_rejects)


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``source_file``, ``line_no`` (from 1), ``line`` and ``received_at`` of all text files of ``path``.

    Spark reads large files in blocks. A count of each block's lines, one row
    per block, tells where the numbers of the next one start.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("id"),  # successive within a block
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("source_file", "block").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("block")) - F.col("n")
    blocks = blocks.select("source_file", "block", (before + 1 - F.col("first_id")).alias("shift"))
    return lines.join(bounded_broadcast(blocks), ["source_file", "block"]).select(
        "source_file", (F.col("id") + F.col("shift")).alias("line_no"), "line", "received_at"
    )


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    field_names: Sequence[str],
    sep: str = "\t",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read delimited text files by position into all-text columns.

    Lines end with a line feed and lose one carriage return before it; a
    carriage return elsewhere is part of its field. The header line is skipped, quotes are ordinary characters, empty fields
    become NULL and lines with a wrong field count land in ``_corrupt_record``
    with their raw text (``PERMISSIVE`` mode). The schema is fixed, never
    inferred. The frame is selected whole so that the corrupt-record column is
    filled even when callers later project a few columns.
    """
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in field_names]
        + [T.StructField("_corrupt_record", T.StringType())]
    )
    last = field_names[-1]
    text = strip_cr(F.col(last))
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("lineSep", "\n")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
        .withColumn("_corrupt_record", strip_cr(F.col("_corrupt_record")))
        .filter(F.col("_corrupt_record").isNull() | (F.col("_corrupt_record") != ""))
        .withColumn(last, F.when(text != "", text))
    )
