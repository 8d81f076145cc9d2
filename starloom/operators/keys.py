"""Surrogate key assignment.

New members are numbered above a high-water mark in a defined order, so the
keys a load issues are a function of the data, not of partitioning. Keys of
survivors never change and deleted keys are never reused, because the mark
is saved with each load rather than recomputed from ``max(key)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], name: str = "rank") -> DataFrame:
    """1-based row number per group in ``order_by`` order.

    Each group is numbered by one task, so callers use it only where a group
    has a proven size bound (members of one dimension fit a smallint key).
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def rank_globally(df: DataFrame, order_by: Sequence[str], name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """1-based global row number in ``order_by`` order, without a one-task window.

    The rows are range-partitioned and sorted within partitions; each
    partition's rows get their local position from the record counter of
    ``monotonically_increasing_id`` and an offset equal to the row count of
    all earlier partitions. ``order_by`` must be unique for the result to be
    deterministic. The tagged rows are checkpointed so that counting and
    numbering see the same partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_pid", "_mid", "_offset")
    )


def running_total(df: DataFrame, order_by: Sequence[str], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over all rows up to each one in ``order_by`` order, without a one-task window.

    Like ``rank_globally``, it sums within ranges of the order and adds what
    all earlier ranges hold; ``order_by`` must be unique.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.withColumn("_value", value).repartitionByRange(n, *order_by).withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_pid").agg(F.sum("_value").alias("_sum"))
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn(name, F.sum("_value").over(within)).join(F.broadcast(offsets), "_pid")
    return summed.withColumn(name, F.col(name) + F.col("_offset")).drop("_pid", "_value", "_offset")


def assign_surrogate_keys(
    new_rows: DataFrame,
    order_by: Sequence[str],
    high_water: DataFrame | int,
    key: str,
    partition_by: Sequence[str] = (),
    key_type: str = "smallint",
) -> DataFrame:
    """Number ``new_rows`` as ``high_water + rank`` per group.

    With ``partition_by``, ``high_water`` is a frame with one row per group
    and a ``high_water`` column (groups missing there start at 0). Without
    it, ``high_water`` is a number and the whole frame is one group numbered
    by ``rank_globally``. The key is left as
    a long in ``<key>_long`` next to ``key`` cast to ``key_type`` (NULL when out of range), so
    callers can check the range before trusting the narrow key.
    """
    if partition_by:
        ranked = rank_within_groups(new_rows, partition_by, order_by, "_rank")
        marks = high_water.select(*partition_by, F.col("high_water").cast("long").alias("_mark"))
        ranked = ranked.join(F.broadcast(marks), list(partition_by), "left")
    else:
        ranked = rank_globally(new_rows, order_by, "_rank").withColumn("_mark", F.lit(int(high_water)))
    long_key = F.coalesce(F.col("_mark"), F.lit(0)) + F.col("_rank")
    return (
        ranked.withColumn(f"{key}_long", long_key)
        .withColumn(key, F.col(f"{key}_long").try_cast(key_type))
        .drop("_rank", "_mark")
    )
