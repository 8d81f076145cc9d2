"""Proposed repairs of feed lines that were rejected for one field too few or too many.

A rejected line deletes its employee from the warehouse. Usually a separator
was lost or doubled, so every single edit that gives the line the right
number of fields is tried, and the one after which most fields fit their
columns is proposed. Nothing is loaded: a person confirms the proposals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import member_key
from starloom.operators.columns import project_columns
from starloom.operators.sizing import bounded_broadcast
from starloom.plans.load import classified_feed
from starloom.plans.model import DIMENSIONS, FIELD_COUNT, STAGED_FIELDS
from starloom.plans.staging import misfits, typed
from starloom.sources.feed import accepted_rows
from starloom.sources.tables import read_table

LINE = ["source_file", "snapshot_date", "line_no"]


def _edits() -> Column:
    """Places (``at``: field from 0, ``word``: last word before a cut, 0 for none) where ``fields`` can be edited.

    Only places are listed, so a line with very many spaces is edited one
    place after the other and never held in all its versions at once.
    """
    fields = F.col("fields")
    at = F.sequence(F.lit(0), F.lit(FIELD_COUNT - 1))

    def places(i: Column) -> Column:
        words = F.size(F.split(F.get(fields, i), " "))
        return F.transform(F.sequence(F.lit(0), F.greatest(F.coalesce(words, F.lit(1)), F.lit(1)) - 1), lambda w: F.struct(i.alias("at"), w.alias("word")))

    removed = F.transform(F.sequence(F.lit(0), F.lit(FIELD_COUNT)), lambda i: F.struct(i.alias("at"), F.lit(0).alias("word")))
    joined = F.transform(at, lambda i: F.struct(i.alias("at"), F.lit(1).alias("word")))
    return F.when(F.col("field_count") < FIELD_COUNT, F.flatten(F.transform(at, places))).otherwise(F.concat(removed, joined))


def _edited() -> Column:
    """The fields after the edit at ``at`` and ``word``; null where that edit isn't allowed."""
    fields, at, word = F.col("fields"), F.col("at"), F.col("word")
    own, following = F.get(fields, at), F.get(fields, at + 1)
    before, empty = F.slice(fields, F.lit(1), at), F.array(F.lit(""))
    words = F.split(own, " ")
    left = F.array_join(F.slice(words, F.lit(1), word), " ")
    right = F.array_join(F.slice(words, word + 1, F.size(words)), " ")

    def after(skipped: int) -> Column:
        return F.slice(fields, at + 1 + skipped, F.lit(FIELD_COUNT + 1))

    few = F.col("field_count") < FIELD_COUNT
    return (
        F.when(few & (word == 0), F.concat(before, empty, after(0)))
        .when(few & (F.trim(left) != "") & (F.trim(right) != ""), F.concat(before, F.array(left, right), after(1)))
        .when(~few & (word == 0) & (own == ""), F.concat(before, after(1)))
        .when(~few & (word == 1) & (own != "") & (following != ""), F.concat(before, F.array(F.concat_ws(" ", own, following)), after(2)))
    )


def propose_repairs(classified: DataFrame) -> DataFrame:
    """One row per rejected line that is one field short or over: its best repair, how many fields fit, and how many repairs do as well.

    A field fits if it converts, is neither too wide nor out of range, isn't
    missing where the warehouse needs it, and, for descriptions, occurs in an
    accepted line of the same snapshot. The fields are null when several
    repairs are equally good.
    """
    near = classified.filter((F.col("kind") == "reject") & F.col("field_count").isin(FIELD_COUNT - 1, FIELD_COUNT + 1))
    tried = near.select(*LINE, "fields", "field_count", F.inline(_edits())).select(*LINE, _edited().alias("repaired")).filter("repaired is not null")
    tried = tried.distinct()
    named = {name: F.when(F.get("repaired", F.lit(i)) != "", F.get("repaired", F.lit(i))) for i, name in enumerate(STAGED_FIELDS)}
    rows = typed(project_columns(tried, {**{c: c for c in [*LINE, "repaired"]}, **named}))

    accepted = accepted_rows(classified, STAGED_FIELDS, keep=("snapshot_date",))
    unknown = []
    for d in DIMENSIONS:
        values = accepted.select("snapshot_date", member_key(d.source).alias(f"_k_{d.name}")).distinct().filter(F.col(f"_k_{d.name}").isNotNull())
        rows = rows.withColumn(f"_k_{d.name}", member_key(d.source))
        rows = rows.join(bounded_broadcast(values.withColumn(f"_in_{d.name}", F.lit(True))), ["snapshot_date", f"_k_{d.name}"], "left")
        unknown.append(F.when(F.col(f"_in_{d.name}").isNull(), F.lit(d.source)))
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in ("emp_id", "situation_id")]
    bad = F.size(F.array_union(misfits(), F.array_compact(F.array(*unknown, *missing))))
    scored = rows.select(*LINE, "repaired", (F.lit(FIELD_COUNT) - bad).alias("fitting_fields"))
    per_score = scored.groupBy(*LINE, "fitting_fields").agg(F.count("*").cast("int").alias("candidates"), F.min("repaired").alias("repaired"))
    best = per_score.groupBy("source_file", "line_no").agg(F.max(F.struct("fitting_fields", "candidates", "repaired")).alias("b"))
    sure = F.when(F.col("b.candidates") == 1, F.col("b.repaired"))
    return best.select(
        "source_file", F.col("line_no").cast("int").alias("line_no"), "b.fitting_fields", "b.candidates",
        *[F.when(F.get(sure, F.lit(i)) != "", F.get(sure, F.lit(i))).alias(name) for i, name in enumerate(STAGED_FIELDS)],
    )


def repair_rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Proposed repairs of all delivered lines with one field too few or too many; nothing is loaded."""
    return propose_repairs(classified_feed(read_table(spark, base, "hr_feed_lines")))
