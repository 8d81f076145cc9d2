"""Repairs of rejected lines and rules between columns, on made-up lines and rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from starloom.plans.column_rules import column_rules, rule_breakers
from starloom.plans.load import HEADER, classified_feed
from starloom.plans.model import STAGED_FIELDS
from starloom.plans.repair import propose_repairs

JAN = dt.date(2022, 1, 1)
GOOD = ["7", "Doe, Jane", "F", "01/02/2020", "3", "Clerk", "Front Desk", "First Shift", "Full-time", "Single",
        "05/03/1990", "National", "Group A", "1 234,56", "01/01/1900", "1", "Active", "none given"]


def edited(at: int, remove: int, *new: str) -> list[str]:
    return [*GOOD[:at], *new, *GOOD[at + remove :]]


def test_planted_shifts_are_recovered_and_doubtful_ones_left_open(spark):
    lines = {
        2: GOOD,
        3: edited(5, 2, "Clerk Front Desk"),  # the separator between two descriptions became a space
        4: edited(6, 1, "Front", "Desk"),  # and the other way round
        5: edited(9, 0, ""),  # a separator too many
        6: edited(17, 1),  # the empty last field is missing
        7: edited(17, 1, "none", "given"),
        8: ["x"] * 17,
        9: ["x"] * 16,
        10: edited(1, 2, "Doe, Jane F"),
    }
    rows = [(1, HEADER), *[(n, "\t".join(fields) + "\r") for n, fields in lines.items()]]
    feed = spark.createDataFrame([("f", JAN, dt.datetime(2022, 1, 2), n, line) for n, line in rows],
                                 "source_file string, snapshot_date date, received_at timestamp, line_no int, line string")
    found = {r.line_no: r for r in propose_repairs(classified_feed(feed)).collect()}
    assert set(found) == {3, 4, 5, 6, 7, 8, 10}
    for n in (3, 4, 5, 7):
        assert (found[n].fitting_fields, found[n].candidates) == (18, 1)
        assert [found[n][f] for f in STAGED_FIELDS] == GOOD
    assert found[6].candidates == 1 and [found[6][f] for f in STAGED_FIELDS] == [*GOOD[:17], None]
    assert found[10].candidates == 2 and found[10].emp_id is None  # "F" may belong to the name, and the sex be unknown
    # 17 times "x" fits a name, a sex, a position number and a reason; an empty field also fits the three dates and the salary
    assert found[8].fitting_fields == 5 and found[8].candidates == 4 and found[8].emp_id is None


def test_rules_equal_counting_every_pair(spark):
    columns = ["sex", "title", "department", "shift"]
    rows = [(JAN, "f" if i % 3 else "m ", f"T{i % 10}", f"d{i % 10 // 2}" if i != 44 else None, f"s{(i * 7 + i // 9) % 4}") for i in range(120)]
    rows += [(JAN, "F", "alone", "d9", "s0"), (dt.date(2022, 2, 1), "F", None, "", "S1")]
    frame = spark.createDataFrame(rows, "snapshot_date date, sex string, title string, department string, shift string")
    want = {}
    values = [dict(zip(columns, ((v or "").rstrip(" ").lower() for v in r[1:]), strict=True)) for r in rows if r[0] == JAN]
    for size in (1, 2):
        for given in combinations(columns, size):
            groups = {}
            for v in values:
                groups.setdefault(tuple(v[g] for g in given), []).append(v)
            groups = [g for g in groups.values() if len(g) > 1]
            for c in set(columns) - set(given):
                counted = sum(map(len, groups))
                broken = counted - sum(max(Counter(v[c] for v in g).values()) for g in groups)
                if broken <= 0.05 * counted and not any((g, None, c) in want for g in given):
                    want[(*given, c) if size == 2 else (*given, None, c)] = (counted, broken)
    rules, usual = column_rules(frame, columns)
    found = {(r.determinant_1, r.determinant_2, r.dependent): (r.counted_rows, r.exceptions) for r in rules.collect()}
    assert found == want and want[("title", None, "department")] == (120, 1)
    broken = rule_breakers(frame, columns, rules, usual)
    assert broken.count() == sum(n for _, n in want.values())
    row = broken.filter("determinant_1 = 'title' and determinant_2 is null and dependent = 'department'").collect()
    assert [(r.title, r.department) for r in row] == [("T4", None)]


def test_usual_values_are_kept_only_for_rules_that_hold(spark):
    columns = ["sex", "title", "shift"]
    rows = [(JAN, "fm"[i % 2], f"T{i % 5}", f"s{i * i % 7 % 3}") for i in range(70)]  # no column says anything about another
    rules, usual = column_rules(spark.createDataFrame(rows, "snapshot_date date, sex string, title string, shift string"), columns)
    assert rules.count() == 0
    assert usual.count() == 0
