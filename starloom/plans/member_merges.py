"""Rare dimension members that are probably misspellings of frequent ones.

Every typing error in a description makes a new member. Two members at most
two edits apart share at least one third of the frequent one's text, unedited
and moved by two places at most. Members are therefore joined on such thirds,
never each with each, and only the pairs found are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.members import explode_members
from starloom.plans.model import DIMENSIONS

#: Most code points to insert, delete or replace between two spellings.
MAX_EDITS = 2
#: How many times as many rows the suggested member has, at least.
MIN_RATIO = 20


def _parts(texts: DataFrame, text: str, max_edits: int, moved: bool) -> DataFrame:
    """``texts`` with one row for each part: ``part``, the whole text's ``length``, and the part's text, ``piece``.

    With ``moved``, the parts are those that a text of ``length`` code points
    within ``max_edits`` edits may have in common with ``text``. Of these
    edits, ``shift`` insertions lie before the part and the rest after it.
    """
    reach = range(-max_edits, max_edits + 1) if moved else [0]
    places = [
        F.struct(F.lit(part).alias("part"), F.lit(longer).alias("_longer"), F.lit(shift).alias("_shift"))
        for longer in reach for shift in reach if abs(shift) + abs(longer - shift) <= max_edits
        for part in range(max_edits + 1)
    ]

    def start(part: Column) -> Column:
        return F.floor(part * F.col("length") / (max_edits + 1)).cast("int")

    size = start(F.col("part") + 1) - start(F.col("part"))
    at = start(F.col("part")) + F.col("_shift")
    return (
        texts.select("*", F.inline(F.array(*places)))
        .withColumn("length", F.length(text) - F.col("_longer"))
        .filter((F.col("length") > 0) & (at >= 0) & (at + size <= F.length(text)))
        .withColumn("piece", F.substring(F.col(text), at + 1, size))
        .drop("_longer", "_shift")
    )


def suggest_member_merges(rows: DataFrame, max_edits: int = MAX_EDITS, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The most likely right spelling of each rare member in ``rows`` of snapshots; nothing is merged.

    The nearest member with ``min_ratio`` times as many rows is suggested, of
    equally near ones the most frequent, then the smallest by code point.
    """
    members = explode_members(rows, {d.name: d.source for d in DIMENSIONS}).groupBy("dimension", "member_key").agg(F.count("*").alias("member_rows"))
    members = members.checkpoint()  # a few distinct members instead of reading all rows twice
    frequent = members.filter(F.col("member_rows") >= min_ratio).withColumnsRenamed({"member_key": "suggested_key", "member_rows": "suggested_rows"})
    pairs = _parts(members, "member_key", max_edits, moved=True).join(
        _parts(frequent, "suggested_key", max_edits, moved=False), ["dimension", "part", "length", "piece"]
    )
    near = (
        pairs.filter(F.col("suggested_rows") >= min_ratio * F.col("member_rows"))
        .withColumn("distance", F.levenshtein("member_key", "suggested_key", max_edits))
        .filter("distance > 0")  # -1 if more edits are needed
    )
    best = F.min(F.struct("distance", (-F.col("suggested_rows")).alias("_less"), "suggested_key", "suggested_rows")).alias("best")
    return near.groupBy("dimension", "member_key", "member_rows").agg(best).select(
        "dimension", "member_key", "member_rows", "best.suggested_key", "best.suggested_rows", "best.distance"
    )
