"""Readers for the tables a deployment keeps as Parquet, one folder per table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base, name))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def snapshot_rows(staged: DataFrame, snapshot_date: dt.date | str) -> DataFrame:
    """Rows of one snapshot; a date-partitioned table prunes to one folder."""
    return staged.filter(F.col("snapshot_date") == F.lit(as_date(snapshot_date)))


def read_if_present(read: Callable[[], DataFrame], schema: StructType) -> DataFrame:
    """What ``read`` returns, or an empty frame while its path does not exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return SparkSession.getActiveSession().createDataFrame([], schema)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a table with a fixed schema; a table not created yet reads as empty."""
    return read_if_present(lambda: spark.read.schema(schema).parquet(path), schema)
