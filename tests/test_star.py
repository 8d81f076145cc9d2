"""Star loads on small made-up sales: keys stay, retired ones never return, and bad snapshots publish nothing."""

from __future__ import annotations

import pytest

from starloom.plans import star
from starloom.sources.store import LoadStore

SALES = star.StarModel(("sale", "id"), (star.StarDimension("buyer", "buyer", "buyer_key"), star.StarDimension("town", "town", "town_key")), {"paid": "paid"})


def test_members_keep_their_keys_and_retired_keys_stay_unused(spark, tmp_path, monkeypatch):
    store = LoadStore(spark, str(tmp_path))

    def load(*rows):
        frame = spark.createDataFrame(rows, "id long, buyer long, town string, paid double")
        return {tuple(r) for r in store.read(star.load_star(spark, store, SALES, frame), star.FACT).collect()}

    assert load((1, 30, "Ulm ", 1.0), (2, 10, "ulm", 2.0), (3, None, "", 3.0)) == {(1, 2, 1, 1.0), (2, 1, 1, 2.0), (3, None, None, 3.0)}
    monkeypatch.setattr(star, "bounded_broadcast", lambda frame, rows: frame)  # as if the dimensions were large
    second = ((1, 30, "ULM", 1.0), (4, 20, "Aalen", 4.0))
    assert load(*second) == {(1, 2, 1, 1.0), (4, 3, 2, 4.0)}
    assert load(*second) == {(1, 2, 1, 1.0), (4, 3, 2, 4.0)}
    assert load((5, 10, "Ulm", 5.0)) == {(5, 4, 1, 5.0)}  # key 1 of buyer 10 is retired
    towns = store.read(store.latest(), "town").collect()
    assert [(r.member_id, r.member) for r in towns] == [(1, "Ulm")]
    for bad in ([], [(1, 1, "x", 1.0), (1, 2, "y", 1.0)], [(None, 1, "x", 1.0)]):
        with pytest.raises(star.RejectedSnapshot):
            star.load_star(spark, store, SALES, spark.createDataFrame(bad, "id long, buyer long, town string, paid double"))
    assert store.markers().count() == 4


def test_keys_outgrow_small_integers(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("id", "id * 7 as buyer", "'x' as town", "1.0D as paid")
    store = LoadStore(spark, str(tmp_path))
    fact = store.read(star.load_star(spark, store, SALES, rows), star.FACT)
    assert fact.filter("buyer_key != sale + 1").isEmpty() and fact.agg({"buyer_key": "max"}).first()[0] == 40_000
