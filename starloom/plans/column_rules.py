"""Which columns of a snapshot determine others, and the rows that break these rules.

Values are compared as hashes of their normalised text. Equal rows are first
counted once, then every two or three columns that a rule may concern; all
rules among the same columns follow from one count. Columns with many
different values, such as titles, keep most rows apart, so the other columns
are counted from rows that were summed up without them. Rules of two
determining columns are only looked at where neither of the two is enough.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import norm
from starloom.operators.sizing import bounded_broadcast
from starloom.sources.store import shared_folder
from starloom.sources.tables import read_table

COLUMNS = [
    "sex", "position_desc", "department_desc", "shift_desc", "contract_type_desc",
    "marital_status_desc", "citizenship_desc", "race_desc", "situation_id", "situation_desc",
]
RULE = ["snapshot_date", "determinant_1", "determinant_2", "dependent"]
#: Largest share of the counted rows that may break a rule.
TOLERANCE = 0.05
#: Most usual values to broadcast; each is a date and three numbers.
USUAL_ROWS = 1_000_000


def _hashes(columns: list[str]) -> list[Column]:
    return [F.xxhash64(F.coalesce(norm(c), F.lit(""))).alias(c) for c in columns]


def _rules(columns: int) -> list[tuple[int, int | None, int]]:
    """Every column and every pair of columns with every other column as its dependent, by place."""
    places = range(columns)
    single = [(a, None, c) for a in places for c in places if a != c]
    return single + [(a, b, c) for a, b in combinations(places, 2) for c in places if c not in (a, b)]


def _equal_rows(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[int, set[int]]]:
    """Per snapshot and array of ``values`` the number of rows (``n``), and which places each set of counts has.

    One set (``counted``) has all columns, the next lacks the one with most
    values, the last lacks the two with most.
    """
    sizes = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in columns]).first()
    widest = sorted(range(len(columns)), key=lambda p: -sizes[p])
    places = [set(widest[left_out:]) for left_out in range(3)]
    sets = [["snapshot_date", *[columns[p] for p in sorted(of)]] for of in places]
    hashed = rows.select("snapshot_date", *_hashes(columns)).groupingSets(sets, "snapshot_date", *columns)
    counts = hashed.agg(F.grouping_id().cast("int").alias("counted"), F.count("*").alias("n"))
    ids = [sum(2 ** (len(columns) - 1 - p) for p in range(len(columns)) if p not in of) for of in places]
    return counts.select("snapshot_date", "counted", "n", F.array(*columns).alias("values")), dict(zip(ids, places, strict=True))


def _usual_values(
    counts: DataFrame, counted: dict[int, set[int]], rules: list[tuple[int, int | None, int]], wanted: dict[dt.date, list[int]]
) -> DataFrame:
    """Per snapshot, rule and determining values (``key``) on two rows or more: their rows and the most frequent dependent value.

    ``counts`` and ``counted`` come from ``_equal_rows``; ``wanted`` has the
    numbers of the rules to look at in each snapshot.
    """
    spark = counts.sparkSession
    among = {r: tuple(sorted(p for p in rules[r] if p is not None)) for r in {r for numbers in wanted.values() for r in numbers}}
    number = {places: i for i, places in enumerate(sorted(set(among.values())))}
    smallest = {places: min((c for c in counted if counted[c] >= set(places)), key=lambda c: len(counted[c])) for places in number}
    groups = [
        (d, c, [(number[g], *g, *[None] * (3 - len(g))) for g in sorted({among[r] for r in numbers}) if smallest[g] == c])
        for d, numbers in wanted.items() for c in counted
    ]
    groups = spark.createDataFrame(groups, "snapshot_date date, counted int, groups array<struct<columns int, i int, j int, k int>>")
    asked = [(d, number[among[r]], among[r].index(rules[r][2]), r) for d, numbers in wanted.items() for r in numbers]
    asked = spark.createDataFrame(asked, "snapshot_date date, columns int, dependent int, rule int")

    together = (
        counts.join(F.broadcast(groups), ["snapshot_date", "counted"]).select("snapshot_date", "n", "values", F.inline("groups"))
        .groupBy("snapshot_date", "columns", *[F.get("values", F.col(place)).alias(v) for place, v in zip("ijk", "abc", strict=True)])
        .agg(F.sum("n").alias("n"))
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("dependent"), F.xxhash64(*[v for v in "abc" if v != value]).alias("key"), F.col(value).alias("value"))
        for i, value in enumerate("abc")
    ])
    return (
        together.select("snapshot_date", "columns", "n", F.inline(entries))
        .join(F.broadcast(asked), ["snapshot_date", "columns", "dependent"])
        .groupBy("snapshot_date", "rule", "key")
        .agg(F.sum("n").alias("rows"), F.max("n").alias("usual_rows"), F.max_by("value", "n").alias("usual"))
        .filter("rows > 1")
    )


def column_rules(rows: DataFrame, columns: list[str], tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """The rules that hold per snapshot with ``counted_rows`` and ``exceptions``, and the usual value per key that has exceptions.

    Only determining values that occur on two rows or more count. A rule of
    two columns is left out where one of them suffices.
    """
    rules = _rules(len(columns))
    counts, counted = _equal_rows(rows, columns)
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    dates = [r.snapshot_date for r in counts.select("snapshot_date").distinct().collect()]
    wanted = {d: [i for i, (_, b, _) in enumerate(rules) if b is None] for d in dates}
    found, usual = [], []
    for _ in ("one column", "two columns"):
        per_key = _usual_values(counts, counted, rules, wanted).persist(StorageLevel.MEMORY_AND_DISK)
        totals = per_key.groupBy("snapshot_date", "rule").agg(F.sum("rows").alias("counted"), F.sum(F.col("rows") - F.col("usual_rows")).alias("exceptions"))
        held = [r for r in totals.collect() if r.exceptions <= tolerance * r.counted]  # a few hundred a snapshot at most
        broken = rows.sparkSession.createDataFrame([(r.snapshot_date, r.rule) for r in held if r.exceptions], "snapshot_date date, rule int")
        kept = per_key.filter("rows > usual_rows").join(F.broadcast(broken), ["snapshot_date", "rule"], "left_semi")
        usual.append(kept.select("snapshot_date", "rule", "key", "usual").checkpoint())
        per_key.unpersist()
        found += held
        enough = {(r.snapshot_date, rules[r.rule][0], rules[r.rule][2]) for r in held}
        wanted = {d: [i for i, (a, b, c) in enumerate(rules) if b is not None and not {(d, a, c), (d, b, c)} & enough] for d in dates}
    counts.unpersist()
    names = {i: [None if p is None else columns[p] for p in rule] for i, rule in enumerate(rules)}
    held = [(r.snapshot_date, *names[r.rule], r.counted, r.exceptions, r.rule) for r in found]
    schema = "snapshot_date date, determinant_1 string, determinant_2 string, dependent string, counted_rows bigint, exceptions bigint, rule int"
    return rows.sparkSession.createDataFrame(held, schema), usual[0].unionByName(usual[1])


def rule_breakers(rows: DataFrame, columns: list[str], rules: DataFrame, usual: DataFrame) -> DataFrame:
    """The rows that break each of the rules, with the rule."""
    places = rows.sparkSession.createDataFrame([(i, *rule) for i, rule in enumerate(_rules(len(columns)))], "rule int, i int, j int, k int")
    broken = rules.filter("exceptions > 0").join(F.broadcast(places), "rule")
    broken = broken.groupBy("snapshot_date").agg(F.collect_list(F.struct(*RULE[1:], "rule", "i", "j", "k")).alias("_rules"))
    named = rows.withColumn("_values", F.array(*_hashes(columns))).join(F.broadcast(broken), "snapshot_date").select(*rows.columns, "_values", F.inline("_rules"))
    value = {p: F.get("_values", F.col(p)) for p in "ijk"}
    named = named.select(*rows.columns, *RULE[1:], "rule", F.xxhash64(value["i"], value["j"]).alias("key"), value["k"].alias("value"))
    return named.join(bounded_broadcast(usual, USUAL_ROWS), ["snapshot_date", "rule", "key"]).filter("value != usual").select(*rows.columns, *RULE[1:])


def discover_column_rules(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Rules between the columns of every archived snapshot; the rows that break them are written below ``root``."""
    rows = read_table(spark, base, "hr_staged_rows")
    rules, usual = column_rules(rows, COLUMNS)
    broken = rule_breakers(rows.select("snapshot_date", "source_file", "emp_id", *COLUMNS), COLUMNS, rules, usual)
    broken.write.mode("errorifexists").parquet(f"{root or shared_folder(spark, 'column-rules')}/exceptions")
    return rules.select(*RULE, "counted_rows", "exceptions")
