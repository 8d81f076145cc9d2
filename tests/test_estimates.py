"""Estimates stay within their stated error against exact answers computed by brute force."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from starloom.plans import approx


def _emp(v):
    m = re.fullmatch(r" *([0-9]{1,18}) *", v) if v is not None else None
    return int(m.group(1)) if m else None


def _dept(v):
    if v is None:
        return None
    k = v.rstrip(" ").lower()
    return k or None


def _reason(v):
    if v is None:
        return None
    t = unicodedata.normalize("NFC", v)
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", t)
    t = re.sub(r"[ \t\n\x0b\f\r]+", " ", t)
    t = re.sub(r"\.$", "", t).lower()
    return t or None


def test_distinct_employees_within_bound(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "hr_staged_rows.parquet"), columns=["department_desc", "emp_id"])
    exact = defaultdict(set)
    for d, e in zip(rows.column("department_desc").to_pylist(), rows.column("emp_id").to_pylist()):
        exact[_dept(d)]
        if _emp(e) is not None:
            exact[_dept(d)].add(_emp(e))
    got = {r.department_key: r.approx_employees for r in approx.approx_distinct_employees_by_department(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids) + 2, k


def test_salary_quantiles_within_rank_error(spark, sf001):
    t = pq.read_table(os.path.join(sf001, "wh_employee.parquet"), columns=["department_id", "salary"])
    groups = defaultdict(list)
    for d, s in zip(t.column("department_id").to_pylist(), t.column("salary").to_pylist()):
        if s is not None:
            groups[d].append(s)
    got = {r.department_id: r for r in approx.approx_salary_quantiles_by_department(spark, sf001).collect()}
    assert set(got) == set(groups)
    for d, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            rank = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - rank) for p in positions) <= 0.01 * n + 1, (d, q)


def test_top_reasons_within_count_error(spark, sf001):
    t = pq.read_table(os.path.join(sf001, "hr_staged_rows.parquet"), columns=["termination_reason"])
    reasons = [r for r in t.column("termination_reason").to_pylist() if r is not None]
    total = len(reasons)
    exact = Counter(k for k in map(_reason, reasons) if k is not None)
    got = {r.reason_key: r.approx_rows for r in approx.approx_top_termination_reasons(spark, sf001).collect()}
    assert 0 < len(got) <= 20
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.01 * total
        assert exact[k] >= twentieth - 0.02 * total
    for k, c in exact.items():
        if c > twentieth + 0.02 * total:
            assert k in got
