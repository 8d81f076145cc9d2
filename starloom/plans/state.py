"""Warehouse state: dimension members, key marks and the employee fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.model import DIMENSION_NAMES, FACT_COLUMNS, FACT_SCHEMA, KEY_MAX, MARK_SCHEMA, MEMBER_SCHEMA
from starloom.sources.store import LoadInfo, LoadStore, published_load
from starloom.sources.tables import read_table

MEMBERS_TABLE = "dimension_members"
MARKS_TABLE = "key_marks"
FACT_TABLE = "employee"
REJECTS_TABLE = "rejects"
# Most members a checked state can hold: one smallint key space per dimension.
MEMBER_ROWS_BOUND = KEY_MAX * len(DIMENSION_NAMES)


@dataclass
class WarehouseState:
    """One consistent warehouse: members (long form), high-water marks, fact."""

    members: DataFrame
    marks: DataFrame
    fact: DataFrame
    _member_rows: int | None = None

    def dimension(self, name: str) -> DataFrame:
        return self.members.filter(F.col("dimension") == name)

    def member_count(self) -> int:
        """Rows of ``members``, counted once; bounds every broadcast of them."""
        if self._member_rows is None:
            self._member_rows = self.members.count()
        return self._member_rows

    def mark_values(self) -> dict[str, int]:
        """High-water marks by dimension; one small row per dimension."""
        return {r.dimension: int(r.high_water) for r in self.marks.collect() if r.high_water is not None}


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def published_state(spark: SparkSession, base: str) -> WarehouseState:
    """The published warehouse at ``base``.

    That is the newest load below ``base`` if loads were published there, the
    load itself if ``base`` is a load's folder, and the ``wh_`` tables otherwise.
    """
    info = published_load(spark, base)
    if info:
        return state_from_load(LoadStore(spark, base), info)
    members = _conform(read_table(spark, base, "wh_dimension_members"), MEMBER_SCHEMA).dropDuplicates(
        ["dimension", "member_id"]
    )
    marks = _conform(read_table(spark, base, "wh_key_marks"), MARK_SCHEMA)
    fact = _conform(read_table(spark, base, "wh_employee"), FACT_SCHEMA)
    return WarehouseState(members, marks, fact)


def empty_state(spark: SparkSession) -> WarehouseState:
    """No members, marks of 0 and an empty fact: where a rebuild starts."""
    return WarehouseState(
        spark.createDataFrame([], MEMBER_SCHEMA),
        spark.createDataFrame([], MARK_SCHEMA),
        spark.createDataFrame([], FACT_SCHEMA),
        _member_rows=0,
    )


def state_from_load(store: LoadStore, info: LoadInfo) -> WarehouseState:
    """A state this package published: its members passed the key checks, so
    they hold at most one smallint key space per dimension and need no count."""
    return WarehouseState(
        store.read(info, MEMBERS_TABLE),
        store.read(info, MARKS_TABLE),
        store.read(info, FACT_TABLE).select(*FACT_COLUMNS),
        _member_rows=MEMBER_ROWS_BOUND,
    )
