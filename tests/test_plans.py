"""Physical plans have the shape the design promises."""

from __future__ import annotations

import contextlib
import io

from starloom.plans import reports, warehouse_jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_source_lookups_are_broadcast_and_snapshot_filter_is_pushed(spark, sf0001):
    plan = warehouse_jobs.fact_source_rows(spark, sf0001)
    text = plan_text(plan)
    assert text.count("BroadcastHashJoin") >= 7
    assert "SortMergeJoin" not in text
    assert "EqualTo(snapshot_date" in text
    assert "SinglePartition" not in text


def test_flagship_reads_only_the_columns_it_needs(spark, sf0001):
    text = plan_text(reports.headcount_by_department_retention(spark, sf0001))
    scan = next(line for line in text.splitlines() if line.startswith("ReadSchema: struct<emp_id"))
    assert "name" not in scan and "termination_reason" not in scan and "salary" not in scan
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
