"""Load folders: publish a whole warehouse state atomically without a table format.

Each successful load writes every table into a fresh folder
``<root>/load-<id>-<token>/`` and writes its marker last. Readers take the
marked folder with the highest id; a folder without a marker (a run that
stopped halfway) is invisible. Nothing is ever overwritten, so a reader is
never left with an emptied path, and a failed load leaves the last good one
current. One writer per root is assumed.

Markers are small JSON records read with one glob scan, so finding the
current load needs no file-system calls outside Spark.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.tables import ensure_table, read_if_present

MARKER = "_marker"
MARKER_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("base_load_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("measures", T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType()))),
])
LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("message", T.StringType()),
])


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    The location comes from the session's ``spark.checkpoint.dir`` so that
    every executor sees it; there is deliberately no machine-local fallback.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    return f"{base.rstrip('/')}/starloom/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class LoadInfo:
    load_id: int
    folder: str
    snapshot_date: dt.date | None
    source: str | None
    base_load_id: int | None


def _load_info(markers: DataFrame) -> LoadInfo | None:
    """The load with the highest id among ``markers``."""
    rows = markers.orderBy(F.col("load_id").desc()).limit(1).collect()
    return LoadInfo(*[rows[0][c] for c in ("load_id", "folder", "snapshot_date", "source", "base_load_id")]) if rows else None


def published_load(spark: SparkSession, path: str) -> LoadInfo | None:
    """The newest load published below ``path``, or the one whose folder ``path`` is."""
    path = path.rstrip("/")
    if path.rsplit("/", 1)[-1].startswith("load-"):
        return _load_info(read_if_present(lambda: spark.read.schema(MARKER_SCHEMA).json(f"{path}/{MARKER}"), MARKER_SCHEMA))
    return LoadStore(spark, path).latest()


class LoadStore:
    """Published loads under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._next_id: int | None = None

    # -- reading -----------------------------------------------------------
    def markers(self) -> DataFrame:
        return read_if_present(
            lambda: self.spark.read.schema(MARKER_SCHEMA).json(f"{self.root}/load-*/{MARKER}"), MARKER_SCHEMA
        )

    def latest(self) -> LoadInfo | None:
        """The published load with the highest id, or None before the first."""
        return _load_info(self.markers())

    def get(self, load_id: int) -> LoadInfo | None:
        return _load_info(self.markers().filter(F.col("load_id") == load_id))

    def read(self, info: LoadInfo, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{info.folder}/{table}")

    def next_id(self) -> int:
        """One above every id used so far, marked or not (from the log).

        Read from the folder once per store object; this writer then counts on.
        """
        if self._next_id is None:
            ids = [r[0] for r in self.markers().agg(F.max("load_id")).collect() if r[0] is not None]
            ids += [r[0] for r in self.log().agg(F.max("load_id")).collect() if r[0] is not None]
            self._next_id = (max(ids) + 1) if ids else 1
        return self._next_id

    # -- writing -----------------------------------------------------------
    def publish(
        self,
        tables: dict[str, DataFrame],
        snapshot_date: dt.date | None,
        source: str | None,
        base_load_id: int | None = None,
        load_id: int | None = None,
        measures: dict[str, list[Column]] | None = None,
    ) -> LoadInfo:
        """Write ``tables`` to a new folder, then the marker; return the new load.

        ``measures`` holds named aggregates for some of the tables. Spark takes
        them while it writes the rows, and the marker keeps them.
        """
        load_id = self.next_id() if load_id is None else load_id
        info = self.new_load(load_id, snapshot_date, source, base_load_id)
        self.mark(info, self.write(info, tables, measures))
        return info

    def new_load(self, load_id: int, snapshot_date: dt.date | None, source: str | None, base_load_id: int | None) -> LoadInfo:
        """A load with a folder of its own that nothing has been written to; its id counts as used."""
        self._next_id = max(self.next_id(), load_id + 1)
        return LoadInfo(load_id, f"{self.root}/load-{load_id:08d}-{uuid.uuid4().hex[:8]}", snapshot_date, source, base_load_id)

    def write(self, info: LoadInfo, tables: dict[str, DataFrame], measures: dict[str, list[Column]] | None = None) -> dict[str, dict]:
        """Write the tables of a load that stays invisible until it is marked; return what was measured."""
        seen = {name: Observation() for name in measures or {}}

        def write(item):
            name, df = item
            if name in seen:
                df = df.observe(seen[name], *measures[name])
            df.write.mode("errorifexists").parquet(f"{info.folder}/{name}")

        # The tables are independent jobs; Spark runs them side by side.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            list(pool.map(write, tables.items()))
        return {name: o.get for name, o in seen.items()}

    def mark(self, info: LoadInfo, measured: dict[str, dict]) -> None:
        """Publish a load, once every one of its tables has been written."""
        marker = self.spark.createDataFrame(
            [(info.load_id, info.folder, info.snapshot_date, info.source, info.base_load_id, dt.datetime.now(), measured)],
            MARKER_SCHEMA,
        )
        marker.coalesce(1).write.mode("errorifexists").json(f"{info.folder}/{MARKER}")

    def keep_rejects(self, rejects: DataFrame, name: str) -> str:
        """Write the rejected lines of a load that publishes nothing; return their folder."""
        folder = f"{self.root}/rejects/{name}-{uuid.uuid4().hex[:8]}"
        rejects.write.mode("errorifexists").parquet(folder)
        return folder

    # -- load log ----------------------------------------------------------
    def log(self) -> DataFrame:
        return ensure_table(self.spark, f"{self.root}/load_log", LOG_SCHEMA)

    def append_log(self, entries: list[tuple]) -> None:
        """Append log rows (LOG_SCHEMA order); each append adds files, never rewrites."""
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/load_log"
        )
