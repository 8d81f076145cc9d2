"""The published warehouse as snapshot text files of the delivered format.

Another installation can load the files as it loads any delivery. Rows that
it would reject, or read as something else, are kept apart with the reason.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from starloom.functions.convert import names_where
from starloom.functions.measures import retention_days
from starloom.operators.sizing import bounded_broadcast
from starloom.plans.load import HEADER, classified_feed
from starloom.plans.model import DIMENSIONS, STAGED_FIELDS
from starloom.plans.staging import faults, typed
from starloom.plans.state import WarehouseState, published_state
from starloom.sources.feed import named_fields, read_lines
from starloom.sources.store import shared_folder

#: Low bits of ``monotonically_increasing_id``: the row's place in its partition.
PLACE_BITS = (1 << 33) - 1


@pandas_udf(StringType())
def decimal_comma(values: pd.Series) -> pd.Series:
    """The shortest plain decimal that converts back to the same double, with a comma for the point."""
    return values.map(lambda v: np.format_float_positional(v, trim="-").replace(".", ","), na_action="ignore")


def _staged_text(state: WarehouseState) -> DataFrame:
    """Each distinct fact row as ``stored``, with its 18 staging fields as text."""
    rows = state.fact.distinct().withColumn("stored", F.struct("*"))
    for d in DIMENSIONS:
        labels = state.dimension(d.name).select(F.col("member_id").alias(d.fact_key), F.col("member_desc").alias(d.source))
        rows = rows.join(bounded_broadcast(labels, rows=state.member_count()), d.fact_key, "left")
    written = {c: F.date_format(c, "dd/MM/yyyy") for c in ("hire_date", "birth_date", "termination_date")}
    written |= {"employee_name": F.col("name"), "salary": decimal_comma("salary")}
    return rows.select("stored", *[written.get(c, F.col(c)).cast("string").alias(c) for c in STAGED_FIELDS])


def _changed() -> Column:
    """Names of the stored values that a typed row doesn't give back."""
    read = {
        "emp_id": F.col("emp_id_value"), "name": F.col("employee_name"), "sex": F.col("sex"),
        "hire_date": F.col("hire_date_value"), "birth_date": F.col("birth_date_value"),
        "termination_date": F.col("termination_date_value"), "salary": F.col("salary_value"),
        "situation_id": F.col("situation_id_value"), "termination_reason": F.col("termination_reason"),
        "retention_days": retention_days("hire_date_value", "termination_date_value"),
    }
    return names_where([(name, ~value.eqNullSafe(F.col(f"stored.{name}"))) for name, value in read.items()])


def snapshot_lines(state: WarehouseState) -> DataFrame:
    """``emp_id`` and ``line`` of each distinct fact row, with the ``reason`` if it can't be delivered.

    Each line is parsed again by the rules for delivered lines, so ``columns``
    names the fields that would fail a load or come back changed. The reason is
    'several_rows' for ids with different rows, 'line_break', the parser's own
    'field_count' or 'too_long', 'invalid' or 'changed'; NULL means deliverable.
    """
    text = _staged_text(state)
    several = state.fact.distinct().groupBy(F.col("emp_id").alias("_id")).count().filter("count > 1").select("_id", F.lit(True).alias("several"))
    lines = text.select(
        "stored", F.concat_ws("\t", *[F.coalesce(c, F.lit("")) for c in STAGED_FIELDS]).alias("line"), F.lit(2).alias("line_no")
    ).join(several, F.col("stored.emp_id") == F.col("_id"), "left")
    parsed = typed(classified_feed(lines).select("stored", "line", "several", "reason", *named_fields(STAGED_FIELDS)))
    judged = parsed.select("stored", "line", "several", "reason", faults().alias("faults"), _changed().alias("changed"))
    reason = (
        F.when(F.col("several"), "several_rows")
        .when(F.contains("line", F.lit("\n")), "line_break")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.size("faults") > 0, "invalid")
        .when(F.size("changed") > 0, "changed")
    )
    return judged.select("stored.emp_id", "line", reason.alias("reason"), F.array_union("faults", "changed").alias("columns"))


def write_snapshot_files(lines: DataFrame, path: str) -> None:
    """Write ``line`` to UTF-8 text files, each starting with the header of delivered files."""
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE_BITS)) == 0
    value = F.when(first, F.concat(F.lit(f"{HEADER}\n"), "line")).otherwise(F.col("line"))
    # One file per partition: a file split off by size would have no header.
    lines.select(value.alias("value")).write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)


def export_snapshot_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Unload the published warehouse below ``root`` and return the lines read back from its files.

    ``root``/files holds the text files, ``root``/set_aside the rows left out
    with their reasons. Without ``root`` they go to a fresh shared folder.
    """
    root = root or shared_folder(spark, "unload")
    lines = snapshot_lines(published_state(spark, base)).persist(StorageLevel.DISK_ONLY)
    try:
        lines.filter("reason is not null").write.parquet(f"{root}/set_aside")
        write_snapshot_files(lines.filter("reason is null"), f"{root}/files")
    finally:
        lines.unpersist()
    written = classified_feed(read_lines(spark, f"{root}/files")).filter("kind = 'data'")
    return written.select(F.get("fields", F.lit(0)).cast("bigint").alias("emp_id"), F.col("text").alias("line"))
