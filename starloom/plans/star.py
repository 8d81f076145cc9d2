"""Loading snapshots into a star schema that a model describes, with keys of any size.

The rules are those of the employee warehouse: a snapshot is the whole truth,
members keep their keys, new ones get the next keys in the order of their
natural keys, a retired key is never issued again, and only a load that
passes its checks is published. Nothing here assumes that a dimension is
small: keys are issued by a distributed ranking, and a dimension is only
broadcast after its rows are counted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import member_key, spelling
from starloom.operators.checks import check_primary_key
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.sizing import bounded_broadcast
from starloom.sources.store import LoadInfo, LoadStore

FACT = "fact"
MARKS = "key_marks"


@dataclass(frozen=True)
class StarDimension:
    """A dimension drawn from the snapshot column ``source``; ``fact_key`` is the fact's column for its keys."""

    name: str
    source: str
    fact_key: str


@dataclass(frozen=True)
class StarModel:
    """``key`` maps the fact's key column to its source, ``values`` the other stored columns to theirs."""

    key: tuple[str, str]
    dimensions: tuple[StarDimension, ...]
    values: dict[str, str]


class RejectedSnapshot(ValueError):
    """A snapshot that breaks a rule; nothing of it was published."""


def _natural_key(snapshot: DataFrame, source: str) -> tuple[F.Column, F.Column]:
    """Matching form and spelling of a member: text ignores case and trailing spaces, other types are taken as they are."""
    if isinstance(snapshot.schema[source].dataType, T.StringType):
        return member_key(source), spelling(source)
    return F.col(source), F.col(source)


def _synced_members(snapshot: DataFrame, dimension: StarDimension, old: DataFrame | None, mark: int) -> DataFrame:
    """``member_id``, ``natural_key`` and ``member`` of one dimension: survivors with their keys, then new ones above ``mark``."""
    key, spelled = _natural_key(snapshot, dimension.source)
    found = snapshot.select(key.alias("natural_key"), spelled.alias("member")).filter("natural_key is not null").distinct()
    found = found.groupBy("natural_key").agg(F.min("member").alias("member"))
    if old is None:
        return assign_surrogate_keys(found, ["natural_key"], mark, "member_id", key_type="bigint").select("member_id", "natural_key", "member")
    kept = old.join(found.select("natural_key"), "natural_key", "left_semi").select("member_id", "natural_key", "member")
    new = found.join(old.select("natural_key"), "natural_key", "left_anti")
    return kept.unionByName(assign_surrogate_keys(new, ["natural_key"], mark, "member_id", key_type="bigint").select("member_id", "natural_key", "member"))


def load_star(spark: SparkSession, store: LoadStore, model: StarModel, snapshot: DataFrame, snapshot_date: dt.date | None = None, allow_empty: bool = False) -> LoadInfo:
    """Sync every dimension and the fact with ``snapshot`` on top of the last load in ``store``, and publish the result.

    A missing or repeated fact key, or an empty snapshot that ``allow_empty``
    doesn't allow, raises ``RejectedSnapshot`` and publishes nothing. A row
    without a member of some dimension has a null key there.
    """
    name, source = model.key
    if not check_primary_key(snapshot.select(source), [source]).isEmpty():
        raise RejectedSnapshot(f"{source} is missing or repeated in some rows")
    if not allow_empty and snapshot.isEmpty():
        raise RejectedSnapshot("the snapshot is empty")
    last = store.latest()
    marks = {r["dimension"]: r["high_water"] for r in store.read(last, MARKS).collect()} if last else {}
    tables, new_marks, fact = {}, [], snapshot
    for d in model.dimensions:
        old = store.read(last, d.name) if last else None
        members = _synced_members(snapshot, d, old, marks.get(d.name, 0)).checkpoint()
        size = members.agg(F.count("*").alias("rows"), F.max("member_id").alias("largest")).first()
        new_marks.append((d.name, max(marks.get(d.name, 0), size["largest"] or 0)))
        tables[d.name] = members
        lookup = members.select(F.col("natural_key").alias(f"_{d.name}"), F.col("member_id").alias(f"_id_{d.name}"))
        fact = fact.withColumn(f"_{d.name}", _natural_key(snapshot, d.source)[0]).join(bounded_broadcast(lookup, rows=size["rows"]), f"_{d.name}", "left")
    tables[FACT] = fact.select(
        F.col(source).alias(name),
        *[F.col(f"_id_{d.name}").alias(d.fact_key) for d in model.dimensions],
        *[F.col(value).alias(column) for column, value in model.values.items()],
    )
    tables[MARKS] = spark.createDataFrame(new_marks, "dimension string, high_water bigint")
    counted = {table: [F.count(F.lit(1)).alias("rows")] for table in tables}
    return store.publish(tables, snapshot_date, "star", base_load_id=last.load_id if last else None, measures=counted)


#: Orders with the customer, the customer's nation and the priority of each.
ORDERS = StarModel(
    key=("order_key", "o_orderkey"),
    dimensions=(
        StarDimension("customer", "o_custkey", "customer_key"),
        StarDimension("nation", "n_name", "nation_key"),
        StarDimension("priority", "o_orderpriority", "priority_key"),
    ),
    values={"order_date": "o_orderdate", "total_price": "o_totalprice"},
)
