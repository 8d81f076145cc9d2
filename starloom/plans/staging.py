"""Staged snapshot rows: typed conversion and the row-level checks on them.

A snapshot is all staged rows of one date, as text. ``typed`` converts them
by the warehouse's lenient rules once; the checks below read that frame.
All of it is narrow column work followed by small aggregations. Each rule
is written once (``_failed_values``, ``_missing``, ``_too_wide``) and used
both by the detailed check reports and by the compact load validation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.convert import (
    conversion_failed,
    names_where,
    parse_decimal_comma,
    parse_dmy_date,
    parse_emp_id,
    parse_smallint,
)
from starloom.functions.text import norm
from starloom.operators.checks import check_cardinality_many
from starloom.operators.columns import override_values
from starloom.plans.model import DEPARTMENT_OVERRIDES, EMP_ID_MAX, TEXT_WIDTHS

# Converted columns: (output name, staged column, parser), in failure-report order.
CONVERSIONS = [
    ("emp_id", "emp_id", parse_emp_id),
    ("hire_date", "hire_date", parse_dmy_date),
    ("birth_date", "birth_date", parse_dmy_date),
    ("termination_date", "termination_date", parse_dmy_date),
    ("salary", "salary", parse_decimal_comma),
    ("situation_id", "situation_id", parse_smallint),
]
# Descriptions a fact row needs, in report order.
REQUIRED_DESCRIPTIONS = [
    "marital_status_desc", "position_desc", "department_desc", "shift_desc",
    "citizenship_desc", "contract_type_desc", "race_desc",
]
# Cardinality checks that count rows rather than distinct values.
ROW_COUNTED = ["emp_id"]


def typed(staged: DataFrame) -> DataFrame:
    """Staged text plus converted ``*_value`` columns and ``failed_columns``.

    The text columns stay as given; ``emp_id_value``, ``hire_date_value`` and
    so on hold the conversions (NULL on failure).
    """
    out = staged.select("*", *[parse(F.col(src)).alias(f"{name}_value") for name, src, parse in CONVERSIONS])
    failed = names_where([
        (name, conversion_failed(F.col(src), F.col(f"{name}_value"))) for name, src, _ in CONVERSIONS
    ])
    return out.select("*", failed.alias("failed_columns"))


def coerce_types(staged: DataFrame) -> DataFrame:
    """The typed view of a snapshot: source file, id text, typed values, failures."""
    t = typed(staged)
    return t.select(
        "source_file",
        F.col("emp_id").alias("emp_id_text"),
        *[F.col(f"{name}_value").alias(name) for name, _, _ in CONVERSIONS],
        "failed_columns",
    )


# -- rules -------------------------------------------------------------------

def _failed_values() -> Column:
    """Array of (column_name, value) for the values that failed conversion."""
    items = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(src).alias("value"))
        for name, src, _ in CONVERSIONS
    ])
    return F.filter(items, lambda it: F.array_contains(F.col("failed_columns"), it["column_name"]))


def _absent(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _missing_keys() -> list[tuple[str, Column]]:
    """Each required key with whether a row leaves it empty, in report order."""
    return [
        ("emp_id", F.col("emp_id_value").isNull()),
        ("situation_id", F.col("situation_id_value").isNull()),
        *[(c, _absent(c)) for c in REQUIRED_DESCRIPTIONS],
        ("position_department", _absent("department_desc") & ~_absent("position_desc")),
    ]


def _missing() -> Column:
    """Names of the required keys a row leaves empty, in report order."""
    return names_where(_missing_keys())


def _too_wide() -> Column:
    """Array of (column_name, value, limit_value, length) breaking a width or range."""
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("value"),
            F.lit(n).cast("bigint").alias("limit_value"),
            F.length(F.rtrim(F.col(c))).alias("length"),
        )
        for c, n in TEXT_WIDTHS.items()
    ]
    items.append(F.struct(
        F.lit("emp_id").alias("column_name"),
        F.col("emp_id").alias("value"),
        F.lit(EMP_ID_MAX).cast("bigint").alias("limit_value"),
        F.lit(None).cast("int").alias("length"),
    ))
    return F.filter(
        F.array(*items),
        lambda it: F.when(it["column_name"] == "emp_id", F.col("emp_id_value") > EMP_ID_MAX).otherwise(
            it["length"] > it["limit_value"]
        ),
    )


def misfits() -> Column:
    """Names of the fields of a typed row that break a conversion rule, a width or a range."""
    return F.array_union("failed_columns", F.transform(_too_wide(), lambda it: it["column_name"]))


def faults() -> Column:
    """Names of the fields of a typed row that keep it out of the fact: ``misfits`` and missing keys."""
    return F.array_union(misfits(), _missing())


def has_fault() -> Column:
    """Whether a typed row has any of its ``faults``, without listing them: much cheaper over many rows."""
    flags = [conversion_failed(F.col(src), F.col(f"{name}_value")) for name, src, _ in CONVERSIONS]
    flags += [flag for _, flag in _missing_keys()]
    flags += [F.length(F.rtrim(F.col(c))) > n for c, n in TEXT_WIDTHS.items()]
    flags.append(F.col("emp_id_value") > EMP_ID_MAX)
    return reduce(or_, [F.coalesce(flag, F.lit(False)) for flag in flags])


def _cardinality_rows() -> Column:
    """(check, key, value) triples for the three merge-cardinality checks.

    Titles are compared by ``norm`` of their department; overridden titles'
    non-NULL departments count as one value.
    """
    title = norm("position_desc")
    dept = override_values(norm("department_desc"), title, {key: key for key in DEPARTMENT_OVERRIDES})
    return F.array(
        F.struct(F.lit("emp_id").alias("check"), F.col("emp_id_value").cast("string").alias("key"),
                 F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("position_department").alias("check"), title.alias("key"), dept.alias("value")),
        F.struct(F.lit("situation_desc").alias("check"), F.col("situation_id_value").cast("string").alias("key"),
                 norm("situation_desc").alias("value")),
    )


# -- detailed reports -----------------------------------------------------------

def conversion_failures(typed_rows: DataFrame) -> DataFrame:
    """Values that fail conversion, per file, id text, column and value."""
    return (
        typed_rows.filter(F.size("failed_columns") > 0)
        .select("source_file", F.col("emp_id").alias("emp_id_text"), F.inline(_failed_values()))
        .groupBy("source_file", "emp_id_text", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def required_keys(typed_rows: DataFrame) -> DataFrame:
    """Rows that would leave a required fact key empty, with what is missing."""
    return (
        typed_rows.select("source_file", F.col("emp_id").alias("emp_id_text"), _missing().alias("missing"))
        .filter(F.size("missing") > 0)
    )


def column_bounds(typed_rows: DataFrame) -> DataFrame:
    """Text wider than its warehouse column, and employee ids out of range."""
    return (
        typed_rows.select("source_file", F.col("emp_id").alias("emp_id_text"), F.inline(_too_wide()))
        .groupBy("source_file", "emp_id_text", "column_name", "value", "limit_value", "length")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def merge_cardinality(typed_rows: DataFrame) -> DataFrame:
    """Keys that would let two snapshot rows update one warehouse row.

    Output: ``check`` ('emp_id', 'position_department', 'situation_desc'),
    ``key`` and ``occurrences``; all three checks share one aggregation.
    """
    return check_cardinality_many(typed_rows.select(F.inline(_cardinality_rows())), ROW_COUNTED)


# -- compact validation -----------------------------------------------------------

def row_violations(typed_rows: DataFrame) -> DataFrame:
    """Conversion, required-key and width violations as ``check, subject, key, occurrences``.

    One pass over the snapshot emits every violation of a row, then one
    aggregation counts them.
    """
    conv = F.transform(_failed_values(), lambda it: F.struct(
        F.lit("conversion_failures").alias("check"), it["value"].alias("key")))
    req = F.filter(
        F.array(F.struct(F.lit("check_required_keys").alias("check"), F.col("emp_id").alias("key"))),
        lambda _: F.size(_missing()) > 0,
    )
    wide = F.transform(_too_wide(), lambda it: F.struct(
        F.lit("check_column_bounds").alias("check"), it["value"].alias("key")))
    return (
        typed_rows.select(F.col("source_file").alias("subject"), F.inline(F.concat(conv, req, wide)))
        .groupBy("check", "subject", "key")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
