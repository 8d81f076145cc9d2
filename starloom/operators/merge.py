"""Snapshot merges expressed as DataFrame plans.

Parquet tables accept no row-level writes, so each merge takes the old
state and returns the new state; the caller writes it to a new folder.
All merges match on equality of the key columns, so NULL keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.convert import names_where

TARGET = "_t"
SOURCE = "_s"


def changed_columns(columns: Sequence[str], left: str = TARGET, right: str = SOURCE, null_safe: bool = True) -> Column:
    """Array of the column names whose two sides differ, in ``columns`` order.

    Null-safe by default: NULL equals NULL and differs from any value. With
    ``null_safe=False`` a change to or from NULL goes unnoticed, as plain
    ``<>`` would.
    """
    def differs(c: str) -> Column:
        a, b = F.col(f"{left}.{c}"), F.col(f"{right}.{c}")
        return ~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False))
    return names_where([(c, differs(c)) for c in columns])


def any_changed(columns: Sequence[str], left: str = TARGET, right: str = SOURCE, null_safe: bool = True) -> Column:
    """True when any of ``columns`` differs between the two sides."""
    return F.size(changed_columns(columns, left, right, null_safe)) > 0


def classify_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join with a presence marker per side and an ``action`` column.

    ``action`` is 'insert' (source only), 'delete' (target only) or 'match'.
    Both sides stay reachable as the ``_t`` and ``_s`` aliases.
    """
    t = target.withColumn("_in_t", F.lit(True)).alias(TARGET)
    s = source.withColumn("_in_s", F.lit(True)).alias(SOURCE)
    cond = [F.col(f"{TARGET}.{k}") == F.col(f"{SOURCE}.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    action = (
        F.when(F.col(f"{TARGET}._in_t").isNull(), "insert")
        .when(F.col(f"{SOURCE}._in_s").isNull(), "delete")
        .otherwise("match")
    )
    return joined.withColumn("action", action)


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append source rows whose key matches no target row; change nothing else."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def merge_delete_missing(target: DataFrame, source_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only target rows whose key the source still holds."""
    return target.join(source_keys.select(*keys), list(keys), "left_semi")


def merge_update_all(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite every matched target row with the source row, NULLs included.

    The source must be unique on ``keys``. Unmatched target rows are kept
    as they are; nothing is inserted or deleted.
    """
    s = source.withColumn("_in_s", F.lit(True)).alias(SOURCE)
    t = target.alias(TARGET)
    cond = [F.col(f"{TARGET}.{k}") == F.col(f"{SOURCE}.{k}") for k in keys]
    matched = F.col(f"{SOURCE}._in_s").isNotNull()
    out = [
        F.col(f"{TARGET}.{c}") if c in keys
        else F.when(matched, F.col(f"{SOURCE}.{c}")).otherwise(F.col(f"{TARGET}.{c}")).alias(c)
        for c in target.columns
    ]
    return t.join(s, cond, "left").select(*out)


def merge_update_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Type 1 update: overwrite the tracked columns only where they differ.

    Adds ``changed`` (any tracked column replaced). The source must be
    unique on ``keys``; rows are neither inserted nor deleted.
    """
    s = source.select(*keys, *tracked).withColumn("_in_s", F.lit(True)).alias(SOURCE)
    t = target.alias(TARGET)
    cond = [F.col(f"{TARGET}.{k}") == F.col(f"{SOURCE}.{k}") for k in keys]
    matched = F.col(f"{SOURCE}._in_s").isNotNull()
    changed = matched & any_changed(tracked, null_safe=null_safe)
    out = [
        F.when(changed, F.col(f"{SOURCE}.{c}")).otherwise(F.col(f"{TARGET}.{c}")).alias(c)
        if c in tracked else F.col(f"{TARGET}.{c}")
        for c in target.columns
    ]
    return t.join(s, cond, "left").select(*out, changed.alias("changed"))


def merge_sync(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update, insert and delete in one step, as a full snapshot merge does.

    Every target row whose key the source holds becomes a copy of that source
    row (so a key held by two target rows stays twice); source rows with no
    target match are inserted; other target rows are deleted. That is the
    source left-joined to the target's keys: one join, one shuffle of the
    target's key column only. The source must be unique on ``keys``.
    """
    return source.join(target.select(*keys), list(keys), "left").select(*source.columns)
