"""Integrity checks as jobs that return their violating rows.

Parquet tables enforce no keys and ignore NOT NULL, so every constraint of
the warehouse is a query; an empty result means the constraint holds. The
outputs are small and meant to be unioned, so a load runs its checks as one
job rather than many.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, keys: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Keys that are NULL or held by more than one row (within each group).

    Output: ``group_by``, ``keys`` and ``occurrences`` (rows involved).
    """
    counts = df.groupBy(*group_by, *keys).agg(F.count(F.lit(1)).alias("occurrences"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counts.filter((F.col("occurrences") > 1) | any_null)


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child values with no parent row: ``key_value, child_rows``.

    The child is aggregated first, so only its distinct values meet the
    parent in the anti join.
    """
    values = (
        child.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_key).alias("key_value")).distinct()
    return values.join(parents, "key_value", "left_anti")


def check_not_null(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows with any of ``columns`` NULL, with the array ``missing`` of their names."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(*keep, missing.alias("missing")).filter(F.size("missing") > 0)


def check_column_bounds(
    df: DataFrame,
    widths: Mapping[str, int],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Text wider than its column: ``keep, column_name, value, limit_value, length``.

    Width is counted in code points after removing trailing spaces; NULL
    never breaks a limit. One output row per input row and offending column.
    """
    items = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("value"),
            F.lit(n).cast("bigint").alias("limit_value"),
            F.length(F.rtrim(F.col(c))).alias("length"),
        )
        for c, n in widths.items()
    ])
    return (
        df.select(*keep, F.inline(items))
        .filter(F.col("length") > F.col("limit_value"))
    )


def check_merge_cardinality(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys carrying two or more distinct values (NULL counting as one value).

    Output: ``key`` and ``occurrences`` (distinct values). Such a key would
    let two source rows update one target row. Pairs are made distinct first,
    so a hot key costs one partial aggregate, not one task full of rows.
    """
    pairs = df.filter(F.col(key).isNotNull()).select(key, value).distinct()
    return (
        pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_delete_restrict(deleted: DataFrame, key: str, children: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Deleted members still referenced by a child table.

    ``children`` maps an output count column to ``(child, column)``. The
    output keeps the deleted rows referenced by at least one child, with
    one count column per child (0 when that child holds none).
    """
    out = deleted
    refs = []
    for name, (child, column) in children.items():
        counts = child.groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
        refs.append(F.col(name) > 0)
    cond = refs[0]
    for r in refs[1:]:
        cond = cond | r
    return out.filter(cond)



def check_references(child: DataFrame, references: Mapping[str, tuple[str, str]], parents: DataFrame) -> DataFrame:
    """Foreign-key check of many key columns against long-form parents, in one pass.

    ``references`` maps a relationship name to ``(child column, parent
    group)``; ``parents`` holds ``group, key`` rows (for example dimension
    and member id). Output: ``relationship, key_value, child_rows`` for
    non-NULL child values with no parent. The child's key columns are
    unpivoted and aggregated first, so one shuffle of distinct values serves
    every relationship.
    """
    items = F.array(*[
        F.struct(F.lit(rel).alias("relationship"), F.lit(group).alias("group"), F.col(col).alias("key_value"))
        for rel, (col, group) in references.items()
    ])
    values = (
        child.select(F.inline(items))
        .filter(F.col("key_value").isNotNull())
        .groupBy("relationship", "group", "key_value")
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    keys = parents.select(F.col("group"), F.col("key").alias("key_value")).distinct()
    return values.join(keys, ["group", "key_value"], "left_anti").select("relationship", "key_value", "child_rows")


def check_cardinality_many(rows: DataFrame, count_rows: Sequence[str] = (), group_by: Sequence[str] = ()) -> DataFrame:
    """Several cardinality checks over ``check, key, value`` rows in one aggregation.

    For checks named in ``count_rows`` a key fails when it occurs on two or
    more rows; for the others when it carries two or more distinct values
    (NULL counting as one), within each group. NULL keys are ignored.
    Output: ``group_by``, ``check, key, occurrences``.
    """
    per_key = (
        rows.filter(F.col("key").isNotNull())
        .groupBy(*group_by, "check", "key")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("_values"),
        )
    )
    occ = F.when(F.col("check").isin(list(count_rows)), F.col("_rows")).otherwise(F.col("_values"))
    return per_key.select(*group_by, "check", "key", occ.cast("bigint").alias("occurrences")).filter(F.col("occurrences") > 1)
