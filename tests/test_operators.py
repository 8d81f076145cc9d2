"""Schema-independent operators checked against brute-force answers on small rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators import (
    check_column_bounds,
    check_delete_restrict,
    check_foreign_key,
    check_merge_cardinality,
    check_not_null,
    check_primary_key,
    classify_rows,
    distinct_members,
    merge_delete_missing,
    merge_insert,
    merge_sync,
    merge_update_all,
    merge_update_changed,
    rank_globally,
)
from starloom.operators.checks import check_cardinality_many, check_references

TARGET = [(1, "a", 10.0), (2, "b", None), (2, "b2", 5.0), (3, "c", 7.0)]
SOURCE = [(2, "B", 5.0), (3, "c", 8.0), (4, "d", None), (None, "n", 1.0)]
SCHEMA = "k long, name string, v double"


def frames(spark):
    return spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)


def rows(df):
    return sorted(df.collect(), key=lambda r: tuple((x is None, x) for x in r))


def test_merge_insert_adds_unmatched_and_null_keys(spark):
    t, s = frames(spark)
    got = {tuple(r) for r in merge_insert(t, s, ["k"]).collect()}
    assert got == set(TARGET) | {(4, "d", None), (None, "n", 1.0)}


def test_merge_delete_missing_keeps_matched_repeats(spark):
    t, s = frames(spark)
    got = [tuple(r) for r in rows(merge_delete_missing(t, s, ["k"]))]
    assert got == [(2, "b", None), (2, "b2", 5.0), (3, "c", 7.0)]


def test_merge_update_all_overwrites_with_nulls(spark):
    t, s = frames(spark)
    s = s.filter(F.col("k").isNotNull())
    got = [tuple(r) for r in rows(merge_update_all(t, s, ["k"]))]
    assert got == [(1, "a", 10.0), (2, "B", 5.0), (2, "B", 5.0), (3, "c", 8.0)]


def test_merge_update_changed_is_null_safe(spark):
    t, s = frames(spark)
    s = s.filter(F.col("k").isNotNull())
    got = [tuple(r) for r in rows(merge_update_changed(t, s, ["k"], ["v"]))]
    assert got == [(1, "a", 10.0, False), (2, "b", 5.0, True), (2, "b2", 5.0, False), (3, "c", 8.0, True)]


def test_merge_sync_replaces_inserts_and_deletes(spark):
    t, s = frames(spark)
    s = s.filter(F.col("k").isNotNull())
    got = [tuple(r) for r in rows(merge_sync(t, s, ["k"]))]
    assert got == [(2, "B", 5.0), (2, "B", 5.0), (3, "c", 8.0), (4, "d", None)]


def test_classify_rows_marks_each_side(spark):
    t, s = frames(spark)
    got = classify_rows(t.dropDuplicates(["k"]), s.filter(F.col("k").isNotNull()), ["k"])
    counts = {r.action: r.n for r in got.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"match": 2, "delete": 1, "insert": 1}


def test_rank_globally_equals_a_sorted_enumeration(spark):
    keys = [f"k{i:04d}" for i in range(0, 997, 7)] + ["", "Z", "a"]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    ranked = {r.key: r.rank for r in rank_globally(df, ["key"], num_partitions=4).collect()}
    assert ranked == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_distinct_members_fold_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Sales ",), ("sales",), (" Sales",), (None,), ("  ",), ("Sales",)], "d string")
    got = {(r.member_key, r.spelling, tuple(r.spellings), r.rows)
           for r in distinct_members(df, {"department": "d"}, with_spellings=True).collect()}
    assert got == {("sales", "Sales", ("Sales", "sales"), 3), (" sales", " Sales", (" Sales",), 1)}


def test_checks_return_planted_violations(spark):
    dims = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("b", 1)], "dimension string, member_id int")
    pk = {(r.dimension, r.member_id, r.occurrences) for r in check_primary_key(dims, ["member_id"], ["dimension"]).collect()}
    assert pk == {("a", 1, 2), ("a", None, 1)}

    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "ref int")
    parent = spark.createDataFrame([(1,)], "id int")
    assert [tuple(r) for r in check_foreign_key(child, "ref", parent, "id").collect()] == [(2, 2)]

    nn = check_not_null(spark.createDataFrame([(1, None), (None, None), (1, 2)], "a int, b int"), ["a", "b"])
    assert sorted(tuple(r.missing) for r in nn.collect()) == [("a", "b"), ("b",)]

    wide = check_column_bounds(spark.createDataFrame([("abc  ",), ("abcd",), (None,)], "s string"), {"s": 3})
    assert [(r.value, r.length) for r in wide.collect()] == [("abcd", 4)]

    card = check_merge_cardinality(
        spark.createDataFrame([("t", "x"), ("t", None), ("u", "x"), ("u", "x")], "key string, value string"),
        "key", "value",
    )
    assert [(r.key, r.occurrences) for r in card.collect()] == [("t", 2)]


def test_cardinality_many_and_references(spark):
    rows_ = spark.createDataFrame(
        [("id", "1", None), ("id", "1", None), ("id", "2", None), ("title", "a", "x"), ("title", "a", "y")],
        "check string, key string, value string",
    )
    got = {(r.check, r.key, r.occurrences) for r in check_cardinality_many(rows_, ["id"]).collect()}
    assert got == {("id", "1", 2), ("title", "a", 2)}

    fact = spark.createDataFrame([(1, 5), (2, 5), (9, None)], "d_id int, s_id int")
    parents = spark.createDataFrame([("d", 1), ("d", 2), ("s", 4)], "group string, key int")
    refs = check_references(fact, {"fact.d_id": ("d_id", "d"), "fact.s_id": ("s_id", "s")}, parents)
    assert {tuple(r) for r in refs.collect()} == {("fact.d_id", 9, 1), ("fact.s_id", 5, 2)}


def test_delete_restrict_lists_referenced_deletions(spark):
    deleted = spark.createDataFrame([(1, "a"), (2, "b")], "member_id int, member_desc string")
    fact = spark.createDataFrame([(1,), (1,)], "x_id int")
    got = [tuple(r) for r in check_delete_restrict(deleted, "member_id", {"fact_rows": (fact, "x_id")}).collect()]
    assert got == [(1, "a", 2)]


def test_column_operators(spark):
    from starloom.operators import map_attributes, override_values, project_columns

    df = spark.createDataFrame([("accountant i", 3), ("accountant i", None), ("seller", 2)], "t string, d int")
    got = [r[0] for r in df.select(override_values(F.col("d"), F.col("t"), {"accountant i": 1})).collect()]
    assert got == [1, None, 2]
    start, end = map_attributes(F.col("t"), {"seller": ("09:00:00", "17:00:00")}, 2)
    assert [tuple(r) for r in df.select(start, end).collect()] == [(None, None), (None, None), ("09:00:00", "17:00:00")]
    assert project_columns(df, {"title": "t", "twice": F.col("d") * 2}).columns == ["title", "twice"]
