"""Misspelt members, returning people and blanked details equal plain searches over all pairs, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from starloom.plans.anonymity import blank_rare_details
from starloom.plans.fact import consistent_people
from starloom.plans.member_merges import suggest_member_merges
from starloom.plans.model import DIMENSIONS
from starloom.plans.rehires import rehired_pairs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def best_merges(members: Counter) -> set[tuple]:
    """Every member measured against every one with 20 times its rows."""
    found = set()
    for key, n in members.items():
        near = [(edits(key, k), -m, k) for k, m in members.items() if m >= 20 * n and abs(len(k) - len(key)) <= 2]
        near = [x for x in near if x[0] <= 2]
        if near:
            distance, less, k = min(near)
            found.add((key, n, k, -less, distance))
    return found


def test_suggestions_equal_measuring_every_pair(spark):
    rng = random.Random(5)
    usual = ["Production Technician I", "Production Technician II", "Zoë Öz", "a", "bc", "IT", "é", "x" * 300]
    texts = [t for t in usual for _ in range(rng.randint(60, 130))]
    for _ in range(260):
        word = list(rng.choice(usual))
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "é", "𝄞"])
        texts.append("".join(word))
    texts += ["IT  ", "it", "", " ", None]
    columns = [d.source for d in DIMENSIONS]
    rows = spark.createDataFrame([(t, *[None] * 7) for t in texts], ", ".join(f"{c} string" for c in columns))
    members = Counter(t.rstrip(" ").lower() for t in texts if t and t.strip(" "))
    found = {tuple(r)[1:] for r in suggest_member_merges(rows).collect()}
    assert found == best_merges(members) and len(found) > 100


def closest_pairs(people: list[tuple]) -> set[tuple]:
    """Possible pairs taken one by one, the closest first."""
    def words(name):
        return sorted(name.lower().replace(",", " ").split())

    possible = sorted(
        ((hired[3] - left[4]).days, left[0], hired[0])
        for left in people if None not in left[1:] and left[4] >= left[3]
        for hired in people if None not in hired[1:4] and left[4] < hired[3] and left[2] == hired[2] and words(left[1]) == words(hired[1])
    )
    back, before = {}, {}
    for gap, leaver, rehired in possible:
        if leaver not in back and rehired not in before:
            back[leaver], before[rehired] = (rehired, gap), leaver

    def first(leaver):
        while leaver in before:
            leaver = before[leaver]
        return leaver

    return {(leaver, rehired, gap, first(leaver)) for leaver, (rehired, gap) in back.items()}


PEOPLE = "emp_id long, name string, birth_date date, hire_date date, termination_date date"


def test_returns_equal_taking_the_closest_pairs_one_by_one(spark):
    rng = random.Random(3)
    day = dt.date(2020, 1, 1)
    names = ["Doe, Jane", "jane doe", "Jane  Doe,", "Roe, Rich", None]
    people = []
    for i in range(700):  # few days and few names, so that most dates and gaps are tied
        hired = day + dt.timedelta(rng.randrange(120))
        left = rng.choice([None, hired + dt.timedelta(rng.randrange(-3, 40))])
        people.append((i, rng.choice(names), rng.choice([day, day, dt.date(1980, 2, 3), None]), hired if i % 50 else None, left))
    found = {tuple(r) for r in rehired_pairs(spark.createDataFrame(people, PEOPLE)).collect()}
    assert found == closest_pairs(people) and len(found) > 100
    assert max(Counter(f[3] for f in found).values()) > 3  # careers with several returns


def test_no_people_and_contradicting_rows(spark):
    assert rehired_pairs(spark.createDataFrame([], PEOPLE)).count() == 0
    jane = (1, "Jane", None, None, None)
    rows = spark.createDataFrame([jane, jane, (2, "A", None, None, None), (2, "B", None, None, None)], PEOPLE)
    assert [r.emp_id for r in consistent_people(rows).collect()] == [1]


def test_details_are_blanked_until_enough_people_share_them(spark):
    rows = [("a", None, "x")] * 3 + [("a", "q", "x")] * 2 + [("a", "q", "y")] + [("b", "q", "y"), ("b", None, "y")]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, one string, two string, three string")
    found = {r.id: tuple(r)[1:] for r in blank_rare_details(frame, ["three", "two"], ["one"], least=3).select("id", "one", "two", "three").collect()}
    assert found == {0: rows[0], 1: rows[0], 2: rows[0], **{i: ("a", "q", "*") for i in (3, 4, 5)}}  # the last two stay too rare
