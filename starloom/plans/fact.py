"""The employee fact: merge source, computed view and the merge arms."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import age_group, age_years, bad_hiring, retention_days, retention_group
from starloom.functions.text import member_key, norm
from starloom.operators.merge import SOURCE, TARGET, changed_columns, merge_sync
from starloom.operators.sizing import bounded_broadcast
from starloom.plans.dimensions import DimensionSync
from starloom.plans.model import FACT_COLUMNS, FACT_SCHEMA, FACT_VALUE_COLUMNS, LOOKED_UP


def fact_source_rows(typed_rows: DataFrame, sync: DimensionSync) -> DataFrame:
    """The 17 stored fact columns for every snapshot row, repeats kept.

    Seven keys are looked up by ``norm`` of the row's description in the
    synced members (each a broadcast of at most one smallint key space, so
    the whole lookup is one narrow stage over the snapshot). The situation
    key is the file's own id. Text is copied as given.
    """
    # The file's position number is not a key; descriptions become lookup keys in one projection.
    rows = typed_rows.drop("position_id").select("*", *[member_key(d.source).alias(f"_k_{d.name}") for d in LOOKED_UP])
    keys = sync.members.select("dimension", norm("member_desc").alias("text"), "member_id")
    return rows_with_keys(rows, keys, {d.name: f"_k_{d.name}" for d in LOOKED_UP}, sync.member_rows)


def rows_with_keys(
    rows: DataFrame, keys: DataFrame, columns: Mapping[str, str], key_rows: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """The stored fact columns of typed rows, with the ``member_id`` of each text.

    ``keys`` has one row per ``dimension`` and ``text``, ``key_rows`` of them
    per dimension, and ``columns`` names the column of ``rows`` that holds the
    text. With ``by``, rows of many snapshots only find keys that share those
    columns, which stay in the result.
    """
    out = rows
    for d in LOOKED_UP:
        own = keys.filter(F.col("dimension") == d.name).select(
            *by, F.col("text").alias(columns[d.name]), F.col("member_id").alias(d.fact_key)
        )
        out = out.join(bounded_broadcast(own, rows=key_rows.get(d.name, 0)), [*by, columns[d.name]], "left")
    return out.select(
        *by,
        F.col("emp_id_value").alias("emp_id"),
        F.col("employee_name").alias("name"),
        F.col("sex"),
        F.col("birth_date_value").alias("birth_date"),
        "marital_status_id", "position_id", "department_id", "shift_id",
        "citizenship_id", "contract_type_id", "race_id",
        F.col("salary_value").alias("salary"),
        F.col("hire_date_value").alias("hire_date"),
        F.col("termination_date_value").alias("termination_date"),
        F.col("situation_id_value").alias("situation_id"),
        F.col("termination_reason"),
        retention_days("hire_date_value", "termination_date_value").alias("retention_days"),
    ).select(*by, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def fact_view(fact: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """The stored columns plus age, age group, retention group and bad hiring."""
    age = age_years("birth_date", as_of)
    return fact.select(
        *FACT_COLUMNS,
        age.alias("age"),
        age_group(age).alias("age_group"),
        retention_group("termination_date", "retention_days").alias("retention_days_group"),
        bad_hiring("retention_days", "situation_id").alias("bad_hiring"),
    )


def consistent_people(fact: DataFrame) -> DataFrame:
    """One row for each employee id whose rows are all equal."""
    rows = fact.distinct()
    return rows.join(rows.groupBy("emp_id").count().filter("count = 1"), "emp_id", "left_semi")


def merge_fact(target: DataFrame, source: DataFrame) -> DataFrame:
    """Full snapshot merge on emp_id: replace matched rows, insert, delete."""
    return merge_sync(target, source, ["emp_id"])


def employee_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per emp_id of either side: row counts and what a merge does to it.

    ``action``: 'conflict' when the source holds it twice or more, else
    'insert', 'delete', 'update' (some target row differs from the source
    row in any value column, NULL equal to NULL) or 'unchanged'. Both sides
    are aggregated by emp_id before the join, so each side shuffles once.
    """
    src = source.filter(F.col("emp_id").isNotNull())
    s = src.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.any_value(F.struct(*FACT_VALUE_COLUMNS)).alias("_row"),
    )
    t = (
        target.alias(TARGET)
        .join(s.select("emp_id", F.col("_row").alias("_row")).alias("_srow"), "emp_id", "left")
    )
    diff = F.size(
        changed_columns(FACT_VALUE_COLUMNS, left=TARGET, right="_srow._row")
    ) > 0
    per_target = t.select("emp_id", F.when(F.col("_srow._row").isNotNull(), diff).alias("_diff")).groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.max(F.col("_diff").cast("int")).alias("_any_diff"),
    )
    joined = per_target.join(s.select("emp_id", "source_rows"), "emp_id", "full_outer")
    tr = F.coalesce(F.col("target_rows"), F.lit(0))
    sr = F.coalesce(F.col("source_rows"), F.lit(0))
    action = (
        F.when(sr > 1, "conflict")
        .when(tr == 0, "insert")
        .when(sr == 0, "delete")
        .when(F.col("_any_diff") == 1, "update")
        .otherwise("unchanged")
    )
    return joined.select(
        "emp_id", tr.cast("bigint").alias("target_rows"), sr.cast("bigint").alias("source_rows"), action.alias("action")
    )


def load_actions(facts: DataFrame, load: str) -> DataFrame:
    """Per load, its ``rows``, those ``matched`` by the load before it, and those of them ``updated`` since.

    ``load`` counts the loads without gaps, and each holds an emp_id at most
    once. Rows are compared by a 128-bit hash of their values, each hashed
    with a flag that says whether it is NULL.
    """
    flagged = [x for c in FACT_VALUE_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    hashed = facts.select(load, "emp_id", F.struct(F.xxhash64(*flagged), F.xxhash64(F.lit(1), *flagged)).alias("_hash"))
    career = Window.partitionBy("emp_id").orderBy(load)
    matched = F.col("_last") == F.col(load) - 1
    return hashed.select(load, "_hash", F.lag(load).over(career).alias("_last"), F.lag("_hash").over(career).alias("_before")).groupBy(load).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & (F.col("_hash") != F.col("_before"))).alias("updated"),
    )


def changed_employee_columns(target: DataFrame, source: DataFrame) -> DataFrame:
    """For emp_ids with one source row and any target rows: the columns that changed."""
    s = (
        source.filter(F.col("emp_id").isNotNull())
        .groupBy("emp_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*FACT_VALUE_COLUMNS)).alias("_row"))
        .filter(F.col("_n") == 1)
        .select("emp_id", "_row")
    )
    t = target.alias(TARGET).join(s.alias(SOURCE), "emp_id", "inner")
    flags = [
        F.max((~F.col(f"{TARGET}.{c}").eqNullSafe(F.col(f"{SOURCE}._row.{c}"))).cast("int")).alias(c)
        for c in FACT_VALUE_COLUMNS
    ]
    per_id = t.groupBy("emp_id").agg(*flags)
    changed = F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in FACT_VALUE_COLUMNS]))
    return per_id.select("emp_id", changed.alias("changed_columns")).filter(F.size("changed_columns") > 0)
