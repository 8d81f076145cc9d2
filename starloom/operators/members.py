"""Dimension members drawn from wide rows, in one pass for many dimensions.

Members are kept in a long layout -- one row per (dimension, member_key) --
so every dimension of a model is extracted, matched and numbered by the same
aggregation, join and window instead of one job per dimension.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import member_key, norm, spelling
from starloom.operators.sizing import bounded_broadcast


def explode_members(df: DataFrame, columns: Mapping[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and dimension: ``dimension, member_key, spelling``.

    ``columns`` maps dimension name to the description column. NULL and
    empty keys are dropped. ``keep`` carries extra input columns along.
    """
    items = F.array(*[
        F.struct(
            F.lit(dim).alias("dimension"),
            member_key(col).alias("member_key"),
            spelling(col).alias("spelling"),
        )
        for dim, col in columns.items()
    ])
    return (
        df.select(*keep, F.inline(items))
        .filter(F.col("member_key").isNotNull())
    )


def distinct_members(df: DataFrame, columns: Mapping[str, str], with_spellings: bool = False) -> DataFrame:
    """Distinct members per dimension with their smallest spelling and row count.

    Rows are first counted per spelling, which hashes them; the minimum of a
    text needs a sort, and that only sees the few distinct spellings.
    """
    aggs = [F.min("spelling").alias("spelling")]
    if with_spellings:
        aggs.append(F.array_sort(F.collect_set("spelling")).alias("spellings"))
    aggs.append(F.sum("_rows").alias("rows"))
    spelled = explode_members(df, columns).groupBy("dimension", "member_key", "spelling").agg(F.count(F.lit(1)).alias("_rows"))
    return spelled.groupBy("dimension", "member_key").agg(*aggs)


def published_member_keys(members: DataFrame) -> DataFrame:
    """Published members by matching key: ``dimension, member_key, member_id, member_desc``.

    When two members of one dimension share a key, the smaller id is used.
    """
    return (
        members.withColumn("member_key", norm("member_desc"))
        .filter(F.col("member_key").isNotNull())
        .groupBy("dimension", "member_key")
        .agg(
            F.min("member_id").alias("member_id"),
            F.min_by("member_desc", "member_id").alias("member_desc"),
        )
    )


def lookup_existing_keys(members: DataFrame, published: DataFrame) -> DataFrame:
    """Attach each incoming member's published key and spelling, NULL when new.

    Published members are broadcast only after their count is checked.
    """
    keys = published_member_keys(published).withColumnRenamed("member_desc", "published_desc")
    return members.join(bounded_broadcast(keys), ["dimension", "member_key"], "left")
