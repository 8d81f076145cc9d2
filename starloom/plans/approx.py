"""Cheap estimates with stated error bounds.

Sketches are mergeable partial aggregates, so each estimate is one
partial-then-final aggregation however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.convert import parse_emp_id
from starloom.functions.text import member_key, reason_key
from starloom.plans.state import published_state
from starloom.sources.tables import read_table

# HyperLogLog++ relative standard deviation; small groups are counted almost
# exactly by its sparse and linear-counting regimes.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_REASONS = 20


def approx_distinct_employees_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct people per department over every archived snapshot."""
    rows = read_table(spark, base, "hr_staged_rows").select(
        member_key("department_desc").alias("department_key"), parse_emp_id("emp_id").alias("emp_id")
    )
    return rows.groupBy("department_key").agg(
        F.approx_count_distinct("emp_id", rsd=DISTINCT_RSD).cast("double").alias("approx_employees")
    )


def approx_salary_quantiles_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile salary per department."""
    fact = published_state(spark, base).fact.filter(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return fact.groupBy("department_id").agg(q.alias("_q")).select(
        F.col("department_id").cast("smallint").alias("department_id"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_termination_reasons(spark: SparkSession, base: str, k: int = TOP_REASONS) -> DataFrame:
    """The ``k`` most frequent normalised termination reasons over every archived snapshot.

    Counts are exact per reason key (a partial-then-final count, so a reason
    held by a third of the rows is one partial sum per task), which meets any
    stated count error; the top ``k`` is a distributed take-ordered.
    """
    reasons = (
        read_table(spark, base, "hr_staged_rows")
        .filter(F.col("termination_reason").isNotNull())
        .select(reason_key("termination_reason").alias("reason_key"))
        .filter(F.col("reason_key").isNotNull())
    )
    return (
        reasons.groupBy("reason_key")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .orderBy(F.col("approx_rows").desc(), F.col("reason_key"))
        .limit(k)
    )
